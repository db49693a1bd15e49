import random
from itertools import pairwise, product

import numpy as np
import pytest

from termloom.llm import crf, queries
from termloom.llm.line_features import LineFeatureExtractor, split_lines
from termloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from termloom.llm.tables import read_table
from tests.llm.support import DOCUMENTS_SCHEMA, prose, read_rows, words
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(chance: random.Random, n: int) -> str:
    """Generate a synthetic low-quality line of ``n`` garbled words."""
    return " ".join(word.upper() + "$$$" for word in words(chance, n))


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(1)
    texts = [
        "\n".join((junk, prose)[n % 4 > 0](rng, rng.randint(5, 40)) for _ in range(3))
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 1),
        (999, 0),
    ]
    return train_quality_model(
        table(DOCUMENTS_SCHEMA, [*enumerate(texts), (5, None), (None, "x")]),
        table(LABELS_SCHEMA, labels),
    )


def test_crf_marginals_loss_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, 9)
    bounds = np.array([0, 1, 1, 6, 9])
    model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))

    def count_features(labelling: np.ndarray) -> np.ndarray:
        transitions = [
            2 * a + b
            for start, end in pairwise(bounds)
            for a, b in pairwise(labelling[start:end])
        ]
        return np.concatenate(
            [labelling @ features, np.bincount(transitions, minlength=4)]
        )

    labellings = np.array(list(product((0, 1), repeat=9)))
    all_counts = np.array(list(map(count_features, labellings)))
    params = np.append(model.weights, model.transitions)
    potentials = np.exp(all_counts @ params)
    np.testing.assert_allclose(
        model.marginals(features, bounds), potentials @ labellings / potentials.sum()
    )
    loss, weight_grad, transition_grad = crf.log_loss(model, features, labels, bounds)
    assert loss == pytest.approx(
        np.log(potentials.sum()) - count_features(labels) @ params
    )
    np.testing.assert_allclose(
        np.append(weight_grad, transition_grad),
        potentials @ all_counts / potentials.sum() - count_features(labels),
    )


def test_held_out_recall_meets_per_class_thresholds(spark, data_dir):
    folder = data_dir / "sf0.1"
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    held_out = rows(
        queries.quality_scores(spark, str(folder)).where("held_out"),
        "doc_id",
        "predicted",
    )
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out
                    if labels.get(doc_id) == label
                ]
            )
            >= min_recall
        )


def test_query_scores_match_brute_force_length_weighted_marginals(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    extractor = LineFeatureExtractor()
    model = queries.build_quality_model(read_table(spark, folder, "documents"), folder)
    scores = dict(rows(queries.quality_scores(spark, folder), "doc_id", "score"))
    for doc_id, text in read_rows(data_dir / "sf0.001", "documents", "doc_id", "text"):
        if 0 < (n := len(split_lines(text))) <= 8:
            features = np.pad(extractor([text]).own_features, [(1, 1), (0, 0)])
            emissions = [
                np.concatenate([features[i + 1], features[i], features[i + 2]])
                @ model.weights
                for i in range(n)
            ]
            labellings = np.array(list(product((0, 1), repeat=n)))
            potentials = np.exp(
                labellings @ emissions
                + model.transitions[labellings[:, :-1], labellings[:, 1:]].sum(1)
            )
            expected = np.average(
                potentials @ labellings / potentials.sum(),
                weights=list(map(len, split_lines(text))),
            )
            assert scores[doc_id] == pytest.approx(expected, abs=1e-6)


def test_held_out_line_predictions_are_robust_to_surrounding_lines(
    spark, data_dir, table
):
    folder = str(data_dir / "sf0.1")
    rng = random.Random(5)
    documents = read_table(spark, folder, "documents")
    labelled = documents.join(read_table(spark, folder, "labels"), "doc_id")
    held_out = rows(labelled.where(queries.is_held_out()), "quality", "text")
    # A low-quality document may contain clean boilerplate or owe its label to a repeated line, so take
    # only the longest line of each document and skip documents with duplicate lines.
    longest_lines = [
        (label, max(lines, key=len))
        for label, text in held_out
        if len(lines := split_lines(text)) == len(set(lines))
    ]
    lines_by_label = [
        [line for label, line in longest_lines if label == target_label]
        for target_label in (0, 1)
    ]
    labellings = [
        [1, 0] * 4,
        [1] * 4 + [0] * 4,
        [0, 0, 0, 1, 0, 0, 0],
        [1, 1, 1, 0, 1, 1, 1],
    ]
    texts = [
        (n, "\n".join(rng.choice(lines_by_label[label]) for label in labellings[n]))
        for n in range(4)
        for _ in range(200)
    ]
    result = (
        score_quality(
            table(DOCUMENTS_SCHEMA, texts),
            queries.build_quality_model(documents, folder),
        )
        .toArrow()
        .to_pandas()
    )
    for n, labelling in enumerate(map(np.array, labellings)):
        is_correct = (
            np.stack(result.line_scores[result.doc_id == n]).round() == labelling
        )
        assert min(is_correct[:, labelling == label].mean() for label in (0, 1)) >= 0.9
    alternating_score, contiguous_score, *_ = result.groupby("doc_id").score.mean()
    assert alternating_score == pytest.approx(contiguous_score, abs=0.1)


def test_model_learns_from_few_long_documents(table):
    rng = random.Random(6)
    texts = [
        (n, "\n".join((junk, prose)[n % 2](rng, 8) for _ in range(1_300)))
        for n in range(20)
    ]
    documents = table(DOCUMENTS_SCHEMA, texts)
    model = train_quality_model(
        documents, table(LABELS_SCHEMA, [(n, n % 2) for n in range(20)])
    )
    assert rows(drop_low_quality(documents, model), "doc_id") == [
        (n,) for n in range(1, 20, 2)
    ]


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    labels = read_table(spark, folder, "labels")
    documents = read_table(spark, folder, "documents")
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_model = queries.build_quality_model(documents, folder)
    flipped_model = queries.build_quality_model(documents.repartition(3), str(tmp_path))
    np.testing.assert_allclose(baseline_model.weights, flipped_model.weights, atol=1e-9)


def test_lines_are_scored_individually_and_weighted_by_length(table, model):
    rng = random.Random(2)
    lines = [prose(rng, 60), prose(rng, 40), junk(rng, 30), junk(rng, 20)]
    (result,) = score_quality(
        table(DOCUMENTS_SCHEMA, [(1, "\n\n".join(lines))]), model
    ).collect()
    assert [round(score) for score in result.line_scores] == [1, 1, 0, 0]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=list(map(len, lines)))
    )


def test_edge_case_rows_long_texts_and_column_name_collisions(table, model):
    rng = random.Random(3)
    high_quality_rows = [
        (None, prose(rng, 30)),
        (4, (prose(rng, 20) + "\n") * 20_000),
        *[(5, prose(rng, 30))] * 2,
    ]
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        *high_quality_rows,
        (6, junk(rng, 50_000)),
    ]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, score string", [(*row, "own") for row in input_rows]
    )
    assert (
        rows(
            score_quality(documents, model).where("doc_id < 4"), "score", "line_scores"
        )
        == [(0.0, [])] * 3
    )
    assert rows(drop_low_quality(documents, model)) == [
        (*row, "own") for row in high_quality_rows
    ]


def test_empty_tables(table):
    untrained_model = train_quality_model(
        table(DOCUMENTS_SCHEMA, []), table(LABELS_SCHEMA, [])
    )
    assert rows(
        score_quality(table(DOCUMENTS_SCHEMA, [(1, "Any text.")]), untrained_model),
        "score",
    ) == [(0.5,)]
    assert score_quality(table(DOCUMENTS_SCHEMA, []), untrained_model).collect() == []

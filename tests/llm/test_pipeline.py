import random
import textwrap

import corpus_pipeline
from termloom.llm.rows import store
from termloom.llm.tables import SCHEMAS
from tests.llm.support import read_rows
from tests.support import rows


def test_each_stage_removes_its_injected_documents(spark, data_dir, table):
    folder = data_dir / "sf0.001"
    rng = random.Random(1)
    source_rows = read_rows(
        folder, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(folder, "labels", "doc_id", "quality")
        if quality
    }
    vocabulary = " ".join(
        row[1] for row in source_rows if row[0] in high_quality_ids
    ).split()
    clean, duplicated, revised, contaminated = (
        " ".join(rng.choices(vocabulary, k=200)) for _ in range(4)
    )
    long_text, long_contaminated = (
        " ".join(rng.choices(vocabulary, k=150_000)) for _ in range(2)
    )
    long_text, long_contaminated = (
        "\n".join(textwrap.wrap(text, 900)) for text in (long_text, long_contaminated)
    )
    benchmark_text = read_rows(folder, "benchmark", "text")[0][0]
    # The low-quality documents and duplicates are synthetic test data.
    dropped_by_stage = {
        "quality": [(-1, None), (-2, ""), (-3, "BUY!! NOW!! " * 50)],
        "exact_dedup": [(-5, duplicated), (-12, long_text)],
        "near_dedup": [(-6, f"{revised} again"), (-10, f"{long_text} again")],
        "decontaminate": [
            (-8, f"{contaminated} {benchmark_text}"),
            (-9, f"{long_contaminated} {benchmark_text}"),
        ],
    }
    retained_rows = [
        (None, clean),
        (None, clean),
        (-4, duplicated),
        (-7, revised),
        (-11, long_text),
    ]
    injected_rows = [
        (*row, None, None, None)
        for row in sum(dropped_by_stage.values(), retained_rows)
    ]
    data = source_rows + injected_rows
    docs = table(
        f"{SCHEMAS['documents']}, score string, key int, position int",
        [(*row, "own", 1, 1) for row in data],
    )
    expected_dtypes = docs.dtypes
    expected_ids = {row[0] for row in injected_rows}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(folder)))
        expected_ids -= {doc_id for doc_id, _ in dropped_by_stage[name]}
        assert docs.dtypes == expected_dtypes
        assert {
            doc_id for (doc_id,) in rows(docs, "doc_id") if doc_id is None or doc_id < 0
        } == expected_ids
    assert docs.where("doc_id IS NULL").count() == 1
    stream = corpus_pipeline.mix(spark, docs, str(folder)).select("position").collect()
    assert [row.position for row in stream] == list(range(docs.count()))


def test_empty_tables_produce_empty_stream(spark, table, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Exact document similarity: distances for given pairs and all-pairs cosine similarity search."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.common import at_least, total
from termloom.functions.distances import (
    cosine_distance,
    zero_if_negligible,
    euclidean_distance,
)
from termloom.functions.weights import normalize_weight
from termloom.operators.dots import dot_products
from termloom.operators.vectors import Vectors, fingerprint
from termloom.plans.joins import join_lookup, join_with_fanout
from termloom.plans.parallel import get_shuffle_parallelism
from termloom.plans.storage import (
    Measured,
    materialize,
    materialize_with_stats,
    store_step,
)

# Relax pruning bounds by this much, so rounding errors can add candidates but never drop a match.
_TOLERANCE = 1e-6
_MAX_TERMS_FOR_TERM_PAIRS = 160
_MAX_TERMS_PER_TASK = 1_000_000
_SKETCH_WORDS = 2
_SKETCH_PLANES = 3
_OF_DOCUMENT = ("peak", "mass", "sketch")


def pair_distances(vectors: Vectors, pairs: DataFrame) -> DataFrame:
    """Add ``cosine_distance`` and ``euclidean_distance`` to (``left_doc``, ``right_doc``) pairs.

    Both are null if either document is missing or has no terms. Duplicate and reversed pairs are
    computed only once.
    """
    # Unlike least() and greatest(), a conditional swap preserves nulls.
    needs_swap = "left_doc > right_doc"
    keyed_pairs = pairs.selectExpr(
        "*",
        f"IF({needs_swap}, right_doc, left_doc) AS doc_a",
        f"IF({needs_swap}, left_doc, right_doc) AS doc_b",
    )
    sums = [F.col(name) for name in ("dot", "square_a", "square_b")]
    distances = dot_products(
        vectors, keyed_pairs.select("doc_a", "doc_b").distinct()
    ).select(
        "doc_a",
        "doc_b",
        zero_if_negligible(cosine_distance(*sums)).alias("cosine_distance"),
        zero_if_negligible(euclidean_distance(*sums)).alias("euclidean_distance"),
    )
    return join_lookup(keyed_pairs, distances, ["doc_a", "doc_b"], "left").drop(
        "doc_a", "doc_b"
    )


def find_similar_pairs(vectors: Vectors, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of unit vectors (``doc_a`` < ``doc_b``) with ``cosine`` >= ``threshold``.

    Prefix filtering limits comparisons without missing any pair. Exact duplicates are searched as one
    document. Documents are joined on signatures that any sufficiently similar pair must share, and
    pruned if their sketches prove too little weight overlap. The rest get an exact cosine over all terms.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    fingerprints, canonical_docs = _group_duplicates(vectors)
    bound = threshold - _TOLERANCE
    candidates = _generate_candidate_pairs(
        store_step(_build_prefixes(vectors, canonical_docs, bound)), bound
    )
    matches = dot_products(vectors, candidates).where(at_least("dot", threshold))
    self_pairs = canonical_docs.where("n_copies > 1").selectExpr(
        "doc_id AS doc_a", "doc_id AS doc_b", "1D AS dot"
    )
    return _expand_duplicate_pairs(
        matches.select(*self_pairs.columns).unionByName(self_pairs),
        fingerprints,
        canonical_docs,
    )


def _group_duplicates(vectors: Vectors) -> tuple[DataFrame, DataFrame]:
    """Return the ``fingerprint`` of each non-zero document, and one canonical document per fingerprint.

    ``peak`` and ``mass`` are the maximum and the sum of a document's absolute normalized weights.
    """
    fingerprints = materialize(
        vectors.raw.where("weight != 0")
        .groupBy("doc_id")
        .agg(
            fingerprint(),
            F.expr("max(abs(weight)) / sqrt(sum(weight * weight)) AS peak"),
            F.expr("sum(abs(weight)) / sqrt(sum(weight * weight)) AS mass"),
            F.count("*").alias("n_terms"),
        )
    )
    stat_aggs = (F.max(name).alias(name) for name in ("peak", "mass", "n_terms"))
    canonical_docs = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), *stat_aggs
    )
    return fingerprints, materialize(canonical_docs)


def _build_prefixes(
    vectors: Vectors, canonical_docs: DataFrame, bound: float
) -> DataFrame:
    """Build each canonical document's ``sketch`` and ``prefix`` (its rarest terms, used for signatures).

    A document's entries are shuffled once, as a single row. Documents too large for one task are not
    sorted: each term gets its own row with ``reach`` 1 and a null sketch, which disables sketch pruning.
    """
    divisors = vectors.documents.select("doc_id", "divisor").broadcast_if_small()
    doc_stats = canonical_docs.select("doc_id", "peak", "mass", "n_terms").join(
        divisors, "doc_id"
    )
    oversized = materialize_with_stats(
        vectors.documents.frame.where(F.col("n_terms") > _MAX_TERMS_PER_TASK).select(
            "doc_id"
        )
    )
    doc_frequencies = vectors.terms.select("term", "df")

    def with_doc_frequency(entries: DataFrame) -> DataFrame:
        return join_lookup(entries, doc_frequencies, "term", load=vectors.term_load)

    squared_weight = F.pow(
        normalize_weight(F.col("weight"), F.col("divisor")), 2
    ).alias("square")
    doc_columns = ("doc_id", "peak", "mass", "n_terms")
    entries = (
        with_doc_frequency(
            vectors.join_documents(oversized, "left_anti")
            if oversized.n_rows
            else vectors.raw
        )
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(df, term, weight)) AS entries"))
        .join(doc_stats, "doc_id")
        .selectExpr(*doc_columns, "divisor", "inline(entries)")
        .select(*doc_columns, "df", "term", squared_weight)
    )
    rarest_first = Window.partitionBy("doc_id").orderBy("df", "term")
    running_sum = F.sum("square").over(
        rarest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    in_prefix = f"df > 1 AND reach + peak * peak >= {bound * bound}"
    prefix = F.expr(
        f"sort_array(collect_list(IF({in_prefix}, struct(df, term, square, reach), NULL))) AS prefix"
    )
    prefixes = (
        entries.withColumn("reach", 1 - running_sum + F.col("square"))
        .groupBy(*doc_columns)
        .agg(prefix, _term_sketch_agg())
    )
    if oversized.n_rows:
        oversized_entries = with_doc_frequency(
            vectors.join_documents(doc_stats.join(oversized.frame, "doc_id"))
        ).where("df > 1")
        prefix = F.array(
            F.struct("df", "term", squared_weight, F.lit(1.0).alias("reach"))
        ).alias("prefix")
        prefixes = prefixes.unionByName(
            oversized_entries.select(*doc_columns, prefix), allowMissingColumns=True
        )
    return prefixes.where("size(prefix) > 0")


def _term_sketch_agg() -> Column:
    """Aggregate a document's entries into a sketch of bitmaps indexed by term hash.

    ``held`` flags terms that also occur in other documents. The bit planes encode their squared weights,
    rounded down to multiples of ``unit``. ``own`` is the squared weight of terms unique to the document.
    """
    unit = f"peak * peak / {2**_SKETCH_PLANES - 0.5}"
    bit_index = f"int(pmod(xxhash64(term), {64 * _SKETCH_WORDS}))"
    fields = ["sum(IF(df = 1, square, 0)) AS own", f"{unit} AS unit"]
    for word in range(_SKETCH_WORDS):
        mask = f"IF(df > 1 AND {bit_index} DIV 64 = {word}, shiftleft(1L, {bit_index}), 0L)"
        fields.append(f"bit_or({mask}) AS held{word}")
        for plane in range(_SKETCH_PLANES):
            fields.append(
                f"bit_or({mask} * getbit(int(square / ({unit})), {plane})) AS plane{plane}_{word}"
            )
    return F.expr(f"struct({', '.join(fields)}) AS sketch")


def _most_shared(sketch: str, other: str) -> str:
    """Return SQL for an upper bound on shared squared weight. An unset bit proves a term is absent."""
    unshared_units = " + ".join(
        f"{2**plane} * bit_count({sketch}.plane{plane}_{word} & ~{other}.held{word})"
        for plane in range(_SKETCH_PLANES)
        for word in range(_SKETCH_WORDS)
    )
    return f"coalesce(1 - {sketch}.own - {sketch}.unit * ({unshared_units}), 1)"


def _signatures(prefixes: DataFrame, bound: float) -> DataFrame:
    """Generate each document's ``signature`` values, the join keys for candidate pairs.

    Terms are ordered rarest first. By Cauchy-Schwarz, the squared cosine is at most the product of
    the two documents' squared weights on their shared terms. Given the first shared term, each
    factor is at most its ``reach``: the total squared weight from that term onward. Given the first
    two shared terms, it is at most the squared weight of the first plus the ``reach`` of the second.

    Two documents are paired only if at least one is a ``seeker`` (probe side) for the signature. For
    term pairs this requires ``reach >= bound``, which the larger ``reach`` of any match satisfies.
    Single terms are far less selective. They are probed only by long documents, which would generate
    too many term pairs, and when one term has enough weight to meet the threshold alone.
    """
    min_reach = bound * bound
    is_long = f"n_terms > {_MAX_TERMS_FOR_TERM_PAIRS}"
    return (
        prefixes.selectExpr("*", "posexplode(prefix) AS (place, first)")
        .selectExpr(
            "*",
            f"posexplode(slice(prefix, place + 1, IF({is_long}, 1, size(prefix)))) AS (gap, second)",
        )
        .selectExpr(
            "doc_id",
            *_OF_DOCUMENT,
            "xxhash64(first.term, second.term) AS signature",
            "second.reach + IF(gap = 0, 0, first.square) AS reach",
            f"IF(gap = 0, {is_long} OR first.square >= {min_reach}, reach >= {bound}) AS seeker",
        )
        .where(f"reach >= {min_reach}")
    )


def _generate_candidate_pairs(prefixes: DataFrame, bound: float) -> DataFrame:
    """Return pairs that pass all pruning bounds. The rest are dropped in the join and never shuffled."""
    signatures = _signatures(prefixes, bound)
    signature_stats = materialize_with_stats(
        signatures.groupBy("signature")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(seeker) * double(count(*) - 1) AS load"),
        )
        .where("n > 1"),
        load=total("load"),
    )
    shared_signatures = materialize_with_stats(
        _find_shared_signatures(prefixes, signatures, signature_stats)
    )
    other = F.struct("doc_id", "peak", "mass", "reach", "seeker", "sketch").alias(
        "other"
    )
    other_docs = shared_signatures.select("signature", other)
    return (
        join_with_fanout(
            shared_signatures.frame.where("seeker"),
            other_docs,
            "signature",
            signature_stats.totals["load"],
        )
        .where(f"""(doc_id < other.doc_id OR NOT other.seeker AND doc_id > other.doc_id)
                AND reach * other.reach >= {bound * bound}
                AND least(peak * other.mass, mass * other.peak) >= {bound}
                AND {_most_shared("sketch", "other.sketch")} * {_most_shared("other.sketch", "sketch")}
                    >= {bound * bound}""")
        .selectExpr(
            "least(doc_id, other.doc_id) AS doc_a",
            "greatest(doc_id, other.doc_id) AS doc_b",
        )
        .distinct()
    )


def _find_shared_signatures(
    prefixes: DataFrame, signatures: DataFrame, signature_stats: Measured
) -> DataFrame:
    """Keep the few signatures that can yield pairs. If this needs a shuffle, rejoin sketches after it."""
    shared_keys = materialize_with_stats(
        signature_stats.frame.where("load > 0").select("signature")
    )
    if shared_keys.is_small:
        return join_lookup(signatures, shared_keys, "signature")
    key_counts = signature_stats.frame.selectExpr("signature", "n AS load")
    filtered = store_step(
        join_lookup(
            signatures.drop(*_OF_DOCUMENT), shared_keys, "signature", load=key_counts
        )
    )
    return join_lookup(
        filtered,
        prefixes.select("doc_id", *_OF_DOCUMENT).dropDuplicates(["doc_id"]),
        "doc_id",
    )


def _expand_duplicate_pairs(
    matches: DataFrame, fingerprints: DataFrame, canonical_docs: DataFrame
) -> DataFrame:
    """Expand each pair of canonical documents into all pairs of their duplicates for the final result."""
    duplicate_groups = canonical_docs.where("n_copies > 1").selectExpr(
        "fingerprint", "doc_id AS original"
    )
    duplicates = materialize_with_stats(
        join_lookup(fingerprints, duplicate_groups, "fingerprint").select(
            "original", "doc_id"
        )
    )
    pairs = matches
    for side in "ab":
        join_key = f"doc_{side}"
        side_duplicates = duplicates.select(
            F.col("original").alias(join_key), F.col("doc_id").alias(f"copy_{side}")
        )
        repartitioned = materialize(pairs).repartition(
            get_shuffle_parallelism(matches.sparkSession), *pairs.columns
        )
        pairs = join_lookup(repartitioned, side_duplicates, join_key, "left")
    id_a = "coalesce(copy_a, doc_a)"
    id_b = "coalesce(copy_b, doc_b)"
    return pairs.where("doc_a != doc_b OR copy_a < copy_b").selectExpr(
        f"least({id_a}, {id_b}) AS doc_a",
        f"greatest({id_a}, {id_b}) AS doc_b",
        "dot AS cosine",
    )

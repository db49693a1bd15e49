"""The products that share the most reviewers with each product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.common import set_fingerprint, total
from termloom.operators.dots import dot_products
from termloom.operators.overlaps import MAX_MEMBERS, find_top_overlaps
from termloom.operators.products import distinct_reviewer_pairs
from termloom.operators.vectors import Vectors
from termloom.plans.frames import union_all
from termloom.plans.joins import join_lookup, join_with_fanout
from termloom.plans.ordering import number_rows, top_rows
from termloom.plans.parallel import run_concurrently
from termloom.plans.storage import (
    Measured,
    materialize,
    materialize_with_stats,
    store_columns,
)

_PAIR = ["asin", "other_asin"]
_MAX_REVIEWERS_TO_COUPLE = 24


def top_co_reviewed_products(
    reviews: DataFrame, n: int = 10, prolific_from: int = 256
) -> DataFrame:
    """For each product, find the ``n`` others that share the most reviewers with it.

    Returns ``asin``, ``rank``, ``other_asin``, ``n_shared`` and ``cosine``. No reviewer is excluded.

    Regular reviewers are counted with a self-join on ``reviewer_id``. For reviewers with ``prolific_from`` or
    more products, that would approach a cross join of the catalogue. These prolific reviewers, of whom there
    may be any number, generate only the candidate pairs that could reach the top ``n`` through them alone.
    Their contribution to each pair is counted afterwards.
    """
    pairs = materialize_with_stats(distinct_reviewer_pairs(reviews))
    is_prolific = F.col("n_products") >= prolific_from
    reviewer_stats, product_stats = run_concurrently(
        reviews.sparkSession,
        lambda: materialize_with_stats(
            pairs.frame.groupBy("reviewer_id").agg(F.count("*").alias("n_products")),
            n_prolific=F.count_if(is_prolific),
            n_matches=total(F.when(~is_prolific, F.pow("n_products", 2))),
        ),
        lambda: materialize_with_stats(
            pairs.frame.groupBy("asin").agg(F.count("*").alias("n_reviewers"))
        ),
    )
    prolific = reviewer_stats.where(is_prolific)
    regular_pairs = materialize_with_stats(
        join_lookup(pairs.frame, prolific, "reviewer_id", "left_anti")
    )
    other_pairs = regular_pairs.select("reviewer_id", F.col("asin").alias("other_asin"))
    co_reviews = join_with_fanout(
        regular_pairs.frame,
        other_pairs,
        "reviewer_id",
        reviewer_stats.totals["n_matches"],
    )
    regular_counts = (
        co_reviews.where("asin < other_asin")
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("n_shared"))
    )
    if reviewer_stats.totals["n_prolific"]:
        top_pairs = _ProlificReviews(
            materialize(join_lookup(pairs.frame, prolific, "reviewer_id")), n
        ).complete(regular_counts)
    else:
        top_pairs = _top_pairs_per_product(_symmetrize_pairs(regular_counts), n)

    for prefix in ("", "other_"):
        lookup = product_stats.select(
            *(F.col(name).alias(prefix + name) for name in ("asin", "n_reviewers"))
        )
        top_pairs = join_lookup(
            top_pairs,
            lookup,
            f"{prefix}asin",
            load=lookup.frame.toDF(f"{prefix}asin", "load"),
        )
    cosine = "n_shared / sqrt(double(n_reviewers) * other_n_reviewers) AS cosine"
    return top_pairs.selectExpr("asin", "rank", "other_asin", "n_shared", cosine)


class _ProlificReviews:
    """Co-review counting for prolific reviewers.

    A product's ``profile`` is the fingerprint of its set of prolific reviewers; ``width`` is the set's size.
    """

    def __init__(self, pairs: DataFrame, n: int):
        self._pairs, self._n = pairs, n
        profile_aggs = (
            set_fingerprint("reviewer_id").alias("profile"),
            F.count("*").alias("width"),
        )
        lowest_asins = top_rows(pairs, ["asin"], n + 1, by=["reviewer_id"])
        self._vectors, self._products, self._firsts = run_concurrently(
            pairs.sparkSession,
            lambda: Vectors.from_entries(
                pairs.selectExpr("asin AS doc_id", "reviewer_id AS term", "1 AS weight")
            ),
            lambda: materialize_with_stats(pairs.groupBy("asin").agg(*profile_aggs)),
            lambda: materialize_with_stats(
                lowest_asins.selectExpr("reviewer_id", "asin AS first", "rank")
            ),
        )

    def complete(self, regular_counts: DataFrame) -> DataFrame:
        """Add prolific reviewers to ``regular_counts`` and return the final top ``n`` pairs per product.

        Ties go to the lower id, so a pair that shares a single reviewer can qualify only if it includes one of
        that reviewer's lowest-id products. The provisional ranking then gives the minimum overlap that any
        further candidate must reach.
        """
        seed_pairs = join_lookup(self._pairs, self._firsts, "reviewer_id")
        seed_pairs = seed_pairs.where("asin != first").selectExpr(
            "least(asin, first)", "greatest(asin, first)", "0L"
        )
        known_pairs = materialize(
            regular_counts.union(seed_pairs)
            .groupBy(*_PAIR)
            .agg(F.sum("n_shared").alias("n_shared"))
        )
        exact_counts = (
            known_pairs.unionByName(self._shared(known_pairs))
            .groupBy(*_PAIR)
            .agg(F.sum("n_shared").alias("n_shared"))
        )
        top_pairs = materialize(
            _top_pairs_per_product(_symmetrize_pairs(exact_counts), self._n)
        )
        merged = (
            top_pairs.drop("rank")
            .unionByName(self._nominate(top_pairs))
            .groupBy(*_PAIR)
        )
        return _top_pairs_per_product(
            merged.agg(F.max("n_shared").alias("n_shared")), self._n
        )

    def _shared(self, pairs: DataFrame) -> DataFrame:
        overlaps = dot_products(
            self._vectors, pairs.selectExpr("asin AS doc_a", "other_asin AS doc_b")
        )
        return overlaps.selectExpr(
            "doc_a AS asin", "doc_b AS other_asin", "bigint(dot) AS n_shared"
        )

    def _nominate(self, top_pairs: DataFrame) -> DataFrame:
        """Find candidate pairs that share enough prolific reviewers (at least two) to enter the top ``n``.

        Products with the same profile tie, so each profile needs only one query product, and only its
        lowest-id products are candidates.
        """
        thresholds = (
            top_pairs.where(F.col("rank") == self._n)
            .where("n_shared > 1")
            .select(*_PAIR, "n_shared")
        )
        eligible = self._products.frame.join(thresholds, "asin", "left").selectExpr(
            "*", "greatest(n_shared, 2) AS needed"
        )
        eligible = eligible.where("needed <= width")
        cutoff_asin = F.expr(
            "IF(count(other_asin) = count(*), max(other_asin), NULL) AS last"
        )
        min_aggs = (F.min(name).alias(name) for name in ("asin", "needed"))
        queries = materialize_with_stats(
            eligible.groupBy("profile", "width").agg(*min_aggs, cutoff_asin)
        )
        candidates = top_rows(
            self._products.frame.where("width > 1"),
            ["asin"],
            self._n + 1,
            by=["profile"],
        )
        top_matches = _top_pairs_per_product(
            self._compare(queries.frame, materialize_with_stats(candidates)),
            self._n + 1,
        )
        top_matches = top_matches.join(queries.broadcast_if_small(), "asin").select(
            "profile", "other_asin", "n_shared"
        )
        candidate_pairs = join_lookup(
            eligible.select("asin", "profile"), top_matches, "profile"
        )
        return candidate_pairs.where("asin != other_asin").select(*_PAIR, "n_shared")

    def _compare(self, queries: DataFrame, candidates: Measured) -> DataFrame:
        """Count shared prolific reviewers for a superset of each query product's best matches.

        Queries are joined to candidates on their signatures. A query is *high-fanout* if that join would yield
        more rows for it than there are candidates, as when many reviewers each cover much of the catalogue. Its
        best matches are then found by tiled matrix multiplication, and only candidates with too many reviewers
        for a tile are joined to it.
        """
        query_signatures, candidate_signatures = run_concurrently(
            queries.sparkSession,
            lambda: self._signatures(queries, is_seeker=True),
            lambda: self._signatures(
                candidates.frame.selectExpr("*", "2 AS needed", "NULL AS last"),
                is_seeker=False,
            ),
        )
        fits_in_tile = F.col("width") <= MAX_MEMBERS
        signature_counts = candidate_signatures.frame.groupBy("signature").agg(
            F.count("*").alias("n_all"), F.count_if(~fits_in_tile).alias("n_wide")
        )
        fanout = join_lookup(
            query_signatures.frame, signature_counts, "signature"
        ).groupBy("asin", "width")
        fanout = fanout.agg(*(F.sum(name).alias(name) for name in ("n_all", "n_wide")))
        is_high_fanout = fits_in_tile & (F.col("n_all") > candidates.n_rows)
        n_matches = total(
            F.when(is_high_fanout, F.col("n_wide")).otherwise(F.col("n_all"))
        )
        fanout = materialize_with_stats(
            fanout, n_crowded=F.count_if(is_high_fanout), n_matches=n_matches
        )

        query_keys = query_signatures.frame.join(
            fanout.broadcast_if_small(), ["asin", "width"]
        )
        query_keys = query_keys.select(
            "asin", "needed", F.xxhash64("signature", is_high_fanout).alias("key")
        )
        key_variants = [
            F.xxhash64("signature", F.lit(for_high_fanout))
            for for_high_fanout in (False, True)
        ]
        join_key = F.explode(
            F.when(fits_in_tile, F.array(key_variants[0])).otherwise(
                F.array(*key_variants)
            )
        ).alias("key")
        candidate_keys = materialize_with_stats(
            candidate_signatures.frame.select(
                F.col("asin").alias("other_asin"), "width", join_key
            )
        )
        candidate_pairs = join_with_fanout(
            query_keys, candidate_keys, "key", fanout.totals["n_matches"]
        ).where("width >= needed")
        joined_overlaps = self._shared(candidate_pairs.select(*_PAIR).distinct())
        if not fanout.totals["n_crowded"]:
            return joined_overlaps
        tiled_overlaps = find_top_overlaps(
            self._sets(fanout.where(is_high_fanout)),
            self._sets(candidates.where(fits_in_tile)),
            self._n + 1,
        )
        return joined_overlaps.union(tiled_overlaps.select("id", "other", "n_shared"))

    def _sets(self, products: Measured) -> DataFrame:
        return join_lookup(self._pairs, products, "asin", "left_semi").selectExpr(
            "asin AS id", "reviewer_id AS member"
        )

    def _signatures(self, products: DataFrame, is_seeker: bool) -> Measured:
        """Build prefix-filter join keys for query products (``is_seeker``) or candidate products.

        An overlap of ``needed`` reviewers must include some of a product's least active reviewers.
        Two small profiles are joined only on reviewer pairs. A large profile has too many pairs, so it is
        joined to all others on single reviewers. A key that can at best tie with the ``last`` ranked product
        is pruned if a reviewer's lowest-id products, which are already counted, extend to that id.
        """
        is_large = f"width > {_MAX_REVIEWERS_TO_COUPLE}"
        product_reviewers = join_lookup(
            self._pairs, products.select("asin", "width", "needed", "last"), "asin"
        )
        seed_bounds = self._firsts.where(F.col("rank") == self._n + 1).select(
            "reviewer_id", "first"
        )
        product_reviewers = join_lookup(
            product_reviewers, seed_bounds, "reviewer_id", "left"
        ).selectExpr("*", "(last <= first) IS TRUE AS ties_known")
        ranked = number_rows(
            product_reviewers.drop("last", "first"),
            ["n_products", "reviewer_id"],
            by=["asin"],
        )
        # Unlike a checkpoint, a table does not propagate the constraints that Spark inferred from upstream joins.
        ranked = store_columns(
            ranked.selectExpr("*", "width - rank - needed + 2 AS spare")
        )

        query_size_flags = (
            f"array({is_large})"
            if is_seeker
            else f"IF({is_large}, array(true, false), array(true))"
        )
        single_signatures = ranked.where("spare > int(ties_known)").withColumn(
            "signatures",
            F.expr(
                f"transform({query_size_flags}, wide -> xxhash64(reviewer_id, wide))"
            ),
        )
        small_profiles = ranked.where(f"spare >= 0 AND NOT {is_large}").groupBy(
            "asin", "width", "needed"
        )
        sorted_reviewers = F.expr(
            "sort_array(collect_list(struct(rank, reviewer_id, spare, ties_known))) AS own"
        )
        preceding_sql = "filter(slice(own, 1, i), a -> b.spare > 0 OR NOT (a.ties_known OR b.ties_known))"
        pair_hashes_sql = f"transform(own, (b, i) -> transform({preceding_sql}, a -> xxhash64(a.reviewer_id, b.reviewer_id)))"
        pair_signatures = small_profiles.agg(sorted_reviewers).withColumn(
            "signatures", F.flatten(F.expr(pair_hashes_sql))
        )
        columns = ("asin", "width", "needed", "explode(signatures) AS signature")
        return materialize_with_stats(
            union_all(
                df.selectExpr(*columns) for df in (single_signatures, pair_signatures)
            )
        )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, asin, other_asin, other_asin, asin) AS (asin, other_asin)", "n_shared"
    )


def _top_pairs_per_product(pairs: DataFrame, n: int) -> DataFrame:
    return top_rows(pairs, [F.desc("n_shared"), "other_asin"], n, by=["asin"])

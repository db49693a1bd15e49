"""K-means queries over the corpus: individual steps, full runs and variants."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering import variants
from termloom.clustering.kmeans import Clustering, kmeans
from termloom.clustering.runs import RUN_KEY_COLUMNS, Run, build_run_grid
from termloom.clustering.seeds import choose_seeds, seed_centroids
from termloom.clustering.snapshots import write_history
from termloom.clustering.steps import CentroidsByTerm, explode_assignments
from termloom.functions.distances import COSINE, EUCLIDEAN, cost_to_distance
from termloom.operators.vectors import Vectors
from termloom.plans.storage import new_scratch_path
from termloom.queries import sql
from termloom.queries.inputs import corpus_vectors
from termloom.queries.sql import CORPUS_VECTORS, COSINE_KMEANS, DISTANCES, SWEEP_KMEANS
from termloom.sources.corpus import CorpusFolder
from termloom.sources.tables import read_table, write_table

COSINE_RUN = Run(COSINE, 8)
EUCLIDEAN_RUN = Run(EUCLIDEAN, 8)
BOTH_RUNS = (COSINE_RUN, EUCLIDEAN_RUN)

_TWO_PASS_KMEANS = f"RECURSIVE {CORPUS_VECTORS}, {sql.kmeans('8', max_passes=2)}"

# CTEs that define seed_distances.
_SEED_DISTANCES = f"""{_TWO_PASS_KMEANS},
seed_vectors AS MATERIALIZED (FROM seeds JOIN vectors USING (doc_id)),
seed_dots AS (
    SELECT metric, cluster, v.doc_id, sum(s.weight * v.weight) AS dot
    FROM seed_vectors s JOIN vectors v USING (term) GROUP BY 1, 2, 3
),
seed_pairs AS (
    SELECT metric, k, cluster, b.doc_id, a.doc_id AS seed_doc, a.square AS square_a, b.square AS square_b
    FROM seeds JOIN points a USING (doc_id), points b
),
seed_distances AS (
    SELECT metric, k, doc_id, cluster, seed_doc, {DISTANCES}
    FROM (
        SELECT * REPLACE (coalesce(dot, 0) AS dot)
        FROM seed_pairs LEFT JOIN seed_dots USING (metric, cluster, doc_id)
    )
)"""

# CTE that builds snapshot_lines from history.
SNAPSHOT_LINES = """
snapshot_lines AS (
    SELECT metric, k, iteration, cluster, count(doc_id) AS n_docs,
           format('group_{} : [{}]', cluster,
                  coalesce(string_agg('''' || doc_id || '''', ', ' ORDER BY doc_id), '')) AS snapshot_line
    FROM (SELECT DISTINCT metric, k, iteration, unnest(range(k))::INT AS cluster FROM history)
    LEFT JOIN history USING (metric, k, iteration, cluster)
    GROUP BY metric, k, iteration, cluster
)"""


def run_corpus_sweep(
    spark: SparkSession, sf_dir: str, keep_history: bool = False
) -> Clustering:
    """Cluster the corpus for each k from 2 to 8 with both distance metrics."""
    return kmeans(
        corpus_vectors(spark, sf_dir), build_run_grid(), keep_history=keep_history
    )


def _init_vectors_and_centroids(
    spark: SparkSession, sf_dir: str
) -> tuple[Vectors, CentroidsByTerm]:
    vectors = corpus_vectors(spark, sf_dir)
    centroids_df = seed_centroids(vectors, choose_seeds(vectors.documents, BOTH_RUNS))
    return vectors, CentroidsByTerm.from_table(centroids_df, BOTH_RUNS)


def kmeans_seed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the initial centroids for k=8."""
    vectors = corpus_vectors(spark, sf_dir)
    return seed_centroids(vectors, choose_seeds(vectors.documents, BOTH_RUNS))


KMEANS_SEED_SQL = f"WITH {_TWO_PASS_KMEANS} SELECT * EXCLUDE iteration FROM means WHERE iteration = -1"


def centroid_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance from every document to every initial centroid, using each run's metric."""
    vectors, centroids = _init_vectors_and_centroids(spark, sf_dir)
    costs = centroids.costs(vectors).select(
        "*", F.posexplode("costs").alias("cluster", "cost")
    )
    return costs.select(
        *RUN_KEY_COLUMNS, "doc_id", "cluster", cost_to_distance().alias("distance")
    )


CENTROID_DISTANCES_SQL = f"""WITH {_SEED_DISTANCES}
SELECT metric, k, doc_id, cluster, if(metric = 'Euclidean', euclidean_distance, cosine_distance) AS distance
FROM seed_distances"""


def seed_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cosine and Euclidean distances from every document to each of the eight seed documents."""
    vectors = corpus_vectors(spark, sf_dir)
    seeds = choose_seeds(vectors.documents, [COSINE_RUN])
    distances = CentroidsByTerm.from_table(
        seed_centroids(vectors, seeds), [COSINE_RUN]
    ).distances(vectors)
    seed_doc = F.lit(seeds[COSINE_RUN])[F.col("cluster")].alias("seed_doc")
    return distances.select(
        "doc_id", "cluster", seed_doc, "cosine_distance", "euclidean_distance"
    )


SEED_DISTANCES_SQL = f"""WITH {_SEED_DISTANCES}
SELECT * EXCLUDE (metric, k) FROM seed_distances WHERE metric = 'Euclidean'"""


def kmeans_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its nearest initial centroid."""
    vectors, centroids = _init_vectors_and_centroids(spark, sf_dir)
    assignments = explode_assignments(centroids.nearest(vectors), BOTH_RUNS)
    return assignments.select(
        *RUN_KEY_COLUMNS, "doc_id", "cluster", cost_to_distance().alias("distance")
    )


KMEANS_ASSIGN_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {sql.kmeans("8", max_passes=1)}
SELECT metric, k, doc_id, cluster, distance FROM last_pass"""


def kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the updated centroids after the first iteration."""
    vectors, centroids = _init_vectors_and_centroids(spark, sf_dir)
    return centroids.updated(vectors, *centroids.assign(vectors)).table()


KMEANS_UPDATE_SQL = (
    f"WITH {_TWO_PASS_KMEANS} SELECT * EXCLUDE iteration FROM means WHERE iteration = 0"
)


def kmeans_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents reassigned in each iteration of both k=8 runs."""
    trace = kmeans(corpus_vectors(spark, sf_dir), BOTH_RUNS).trace()
    return trace.select(*RUN_KEY_COLUMNS, "iteration", "n_changed")


KMEANS_CHANGES_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {sql.kmeans("8")}
SELECT metric, k, iteration, count(*) FILTER (changed) AS n_changed FROM history GROUP BY ALL"""


def kmeans_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the documents with k=8 using cosine distance."""
    return (
        kmeans(corpus_vectors(spark, sf_dir), [COSINE_RUN])
        .assignments()
        .drop(*RUN_KEY_COLUMNS)
    )


KMEANS_COSINE_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {COSINE_KMEANS}
SELECT * EXCLUDE (metric, k) FROM last_pass"""


def kmeans_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the documents with k=8 using Euclidean distance."""
    return (
        kmeans(corpus_vectors(spark, sf_dir), [EUCLIDEAN_RUN])
        .assignments()
        .drop(*RUN_KEY_COLUMNS)
    )


KMEANS_EUCLIDEAN_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {sql.kmeans("8", "'Euclidean'")}
SELECT * EXCLUDE (metric, k) FROM last_pass"""


def kmeans_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the eight trained centroids for each metric to a table and return them."""
    centroids = kmeans(corpus_vectors(spark, sf_dir), BOTH_RUNS).centroids()
    return write_table(centroids, new_scratch_path(spark, "centroids")).drop("k")


KMEANS_CENTROIDS_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {sql.kmeans("8")}
SELECT metric, cluster, term, weight, coalesce(size, 0) AS n_docs
FROM last_means
LEFT JOIN (SELECT metric, cluster, count(*) AS size FROM last_pass GROUP BY ALL) USING (metric, cluster)"""


def kmeans_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cluster assignments for every iteration of all 14 sweep runs."""
    return run_corpus_sweep(spark, sf_dir, keep_history=True).history


KMEANS_SWEEP_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {SWEEP_KMEANS}
SELECT metric, k, iteration, doc_id, cluster FROM history"""


def sink_cluster_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write snapshot files for all 14 sweep runs and return their sizes and checksums."""
    snapshot_dir = new_scratch_path(spark, "snapshots")
    write_history(run_corpus_sweep(spark, sf_dir, keep_history=True), snapshot_dir)
    return (
        CorpusFolder(spark, snapshot_dir)
        .checksums()
        .withColumnRenamed("file_path", "file_name")
    )


SINK_CLUSTER_HISTORY_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {SWEEP_KMEANS}, {SNAPSHOT_LINES}
SELECT file_name, strlen(content) AS n_bytes, sha256(content) AS sha256 FROM (
    SELECT metric || '_k' || k || '_iter' || iteration || '.txt' AS file_name,
           string_agg(snapshot_line || chr(10), '' ORDER BY cluster) AS content
    FROM snapshot_lines GROUP BY ALL
)"""


def kmeans_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reassignment count, empty cluster count and cost per iteration for all 14 sweep runs."""
    return run_corpus_sweep(spark, sf_dir).trace()


KMEANS_CONVERGENCE_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {SWEEP_KMEANS}
SELECT metric, k, iteration, count(*) FILTER (changed) AS n_changed,
       (k - count(DISTINCT cluster))::INT AS n_empty, {sql.clamp_distance_noise("sum(cost)")} AS cost
FROM history GROUP BY metric, k, iteration"""


def kmeans_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a run after one iteration, resume it from its checkpoint and return the saved history."""
    vectors = corpus_vectors(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "kmeans")
    variants.resumable_kmeans(vectors, [COSINE_RUN], checkpoint_dir, max_passes=1)
    return variants.resumable_kmeans(vectors, [COSINE_RUN], checkpoint_dir).drop(
        *RUN_KEY_COLUMNS
    )


KMEANS_RESUME_SQL = f"""WITH RECURSIVE {CORPUS_VECTORS}, {COSINE_KMEANS}
SELECT iteration, doc_id, cluster FROM history"""


def kmeans_given_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster a table of dense embeddings with k=8 using each metric."""
    vectors = Vectors.from_arrays(
        read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
    )
    assignments = kmeans(vectors, BOTH_RUNS).assignments()
    return assignments.selectExpr("metric", "doc_id AS vec_id", "cluster", "passes")


KMEANS_GIVEN_VECTORS_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id AS doc_id, generate_subscripts(embedding, 1) AS term, unnest(embedding)::DOUBLE AS weight
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), {sql.kmeans("8")}
SELECT metric, doc_id AS vec_id, cluster, passes FROM last_pass"""


def cluster_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a three-level document hierarchy for browsing, using bisecting k-means."""
    return variants.bisecting_kmeans(corpus_vectors(spark, sf_dir), depth=3)


def _split_sql(level: int) -> str:
    """Build the ``level_<level>`` CTE, which clusters each branch of the parent level separately."""
    branch_queries = (
        f"""(WITH RECURSIVE members AS (
                SELECT doc_id FROM level_{level - 1} WHERE branch = '{"".join(branch)}'
                QUALIFY count(*) OVER () >= 3
            ),
            vectors AS (FROM all_vectors SEMI JOIN members USING (doc_id)),
            {sql.kmeans("2", "'Cosine_Similarity'")}
            SELECT doc_id, cluster FROM last_pass)"""
        for branch in product("01", repeat=level - 1)
    )
    return f"""level_{level} AS MATERIALIZED (
        SELECT doc_id, concat(branch, cluster) AS branch
        FROM level_{level - 1} LEFT JOIN ({" UNION ALL ".join(branch_queries)}) USING (doc_id)
    )"""


CLUSTER_HIERARCHY_SQL = f"""WITH all_vectors AS MATERIALIZED (WITH {CORPUS_VECTORS} FROM vectors),
level_0 AS (SELECT DISTINCT doc_id, '' AS branch FROM all_vectors),
{_split_sql(1)}, {_split_sql(2)}, {_split_sql(3)}
FROM level_3"""


def kmeans_many_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 50 fine-grained clusters, fitted in a few iterations from dispersed seeds."""
    return variants.fit_fine_clusters(corpus_vectors(spark, sf_dir), k=50)

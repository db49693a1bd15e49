"""Query tests on small synthetic tables with hand-calculated expected results.

The corpus has ten documents, so a term that occurs in one document has an IDF of 1. Three documents
contain only the term "ant", and d9 has unnormalized weights of 2 for "hen" and 1 for "ibis".
Eight centroids are initialized from d1 to d8. Clusters 0 and 7 tie for the "ant" documents, and d9,
which is equidistant from all centroids, is assigned to cluster 0. This shifts centroid 0, so the next
iteration reassigns the three "ant" documents to cluster 7.
Products use the same IDs and texts as the documents, and d8 has a second reviewer.
"""

import math
from datetime import datetime

import pytest
from termloom.queries import kmeans, products, search, weights
from termloom.search.quality import compare_hits
from tests.support import rows

WORDS = [
    "ant",
    "Ant.",
    "bee",
    "cat",
    "dog",
    "eel",
    "fox",
    "gnu",
    "the ant",
    "hen " * 10 + "ibis",
]
DAY = datetime(2024, 1, 1)
TABLES = {
    "corpus_files": [(f"box/d{n}", text) for n, text in enumerate(WORDS)],
    "corpus_changes": [
        (1, "box/d0", "delete", None, DAY),
        (2, "box/d2", "put", "ant", DAY),
    ],
    "stop_words": [["the"]],
    "saved_queries": [(1, "ant hen Zoo")],
    "query_lines": [(1, "ant hen Zoo")],
    "reviews": [(n, f"d{n}", "u", 5.0, text, DAY, DAY) for n, text in enumerate(WORDS)]
    + [(n, "d8", "v", 5.0, None, DAY, DAY) for n in (10, 11)],
    "products": [
        (asin, price, "", "", "A")
        for asin, price in [("d0", 1.0), ("d8", 2.0), ("d8", None)]
    ]
    + [("d9", 3.0, "", "", "B")],
}

HALF, HEN, IBIS, ANT = (
    pytest.approx(x) for x in (0.5**0.5, 2 / 5**0.5, 1 / 5**0.5, math.log10(10 / 3))
)
HEN_SCORE = pytest.approx(2 / 10**0.5)
ROOT_TWO = pytest.approx(2**0.5)
ANT_DF_WEIGHTS = [
    pytest.approx((1 + math.log10(3)) * math.log10(ratio)) for ratio in (10 / 3, 3)
]
LAST_TWO_DOCS_FILTER = "IN ('d8', 'd9')"


def test_compare_hits_counts_shared_and_same_rank_hits_separately(table):
    def create_hits_df(doc_ids: str):
        hit_rows = [
            (1, rank, doc_id, float(doc_id != "z"))
            for rank, doc_id in enumerate(doc_ids, 1)
        ]
        return table("query_id bigint, rank int, doc_id string, score double", hit_rows)

    assert rows(compare_hits(create_hits_df("abcdz"), create_hits_df("acbez"))) == [
        (1, 4, 3, 1)
    ]

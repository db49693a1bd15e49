"""Pure-Python reference implementations of the library's algorithms, written for clarity over speed."""

import math
from collections import Counter, defaultdict
from statistics import fmean

from termloom.functions.distances import COSINE


def tokens(text):
    padded = f" {text or ''} "
    cleaned_chars = (
        (
            " "
            if char in ",." and not (prev_char.isdecimal() and next_char.isdecimal())
            else char
        )
        for prev_char, char, next_char in zip(padded, padded[1:], padded[2:])
    )
    return "".join(cleaned_chars).split()


def terms(text, stop_words):
    lowered = (token.lower() for token in tokens(text))
    stripped = (
        "".join(c for c in token if c.isascii() and c.isalnum())
        for token in lowered
        if token not in stop_words
    )
    return [term for term in stripped if term and term not in stop_words]


def postings(texts, stop_words):
    return Counter(
        (doc_id, term) for doc_id, text in texts for term in terms(text, stop_words)
    )


def unit_vectors(texts, stop_words):
    counts = postings(texts, stop_words)
    doc_freq = Counter(term for _, term in counts)
    tfidf = defaultdict(dict)
    for (doc_id, term), tf in counts.items():
        tfidf[doc_id][term] = (1 + math.log10(tf)) * math.log10(
            len(texts) / doc_freq[term]
        )
    return {
        doc_id: {
            term: weight / (math.hypot(*vector.values()) or 1)
            for term, weight in vector.items()
        }
        for doc_id, vector in tfidf.items()
    }


def dot(a, b):
    return sum(a[term] * b[term] for term in a.keys() & b.keys())


def cost(metric, a, b):
    if metric == COSINE:
        return 1 - dot(a, b) / (math.sqrt(dot(a, a) * dot(b, b)) or 1)
    return sum((a.get(term, 0) - b.get(term, 0)) ** 2 for term in a.keys() | b.keys())


def mean(vectors):
    return {
        term: fmean(v.get(term, 0) for v in vectors) for term in set().union(*vectors)
    }


def kmeans(vectors, metric, k):
    """Return the ``{doc_id: cluster}`` assignments of every iteration and the final centroids."""
    centroids = [vectors[doc_id] for doc_id in sorted(vectors)[len(vectors) // k :][:k]]
    history = []
    while len(history) < 2 or history[-1] != history[-2]:
        costs = {
            doc_id: [round(cost(metric, v, c), 9) for c in centroids]
            for doc_id, v in vectors.items()
        }
        history.append({doc_id: row.index(min(row)) for doc_id, row in costs.items()})
        for cluster, members in groups(history[-1]).items():
            centroids[cluster] = mean([vectors[doc_id] for doc_id in members])
    return history, centroids


def groups(assignments):
    members = defaultdict(list)
    for doc_id, cluster in assignments.items():
        members[cluster].append(doc_id)
    return members


def silhouette(vectors, assignments, metric):
    def score_document(doc_id):
        mean_costs = {
            cluster: fmean(
                cost(metric, vectors[doc_id], vectors[m])
                for m in members
                if m != doc_id
            )
            for cluster, members in groups(assignments).items()
            if members != [doc_id]
        }
        intra_cost = mean_costs.pop(assignments[doc_id], None)
        if (
            intra_cost is None
            or not mean_costs
            or max(intra_cost, min(mean_costs.values())) < 1e-9
        ):
            return 0
        inter_cost = min(mean_costs.values())
        return (inter_cost - intra_cost) / max(intra_cost, inter_cost)

    return fmean(map(score_document, vectors))


def bisect(vectors, depth):
    if depth == 0 or len(vectors) < 3:
        return dict.fromkeys(vectors, "")
    history, _ = kmeans(vectors, COSINE, 2)
    return {
        doc_id: f"{branch}{subpath}"
        for branch, members in groups(history[-1]).items()
        for doc_id, subpath in bisect(
            {m: vectors[m] for m in members}, depth - 1
        ).items()
    }

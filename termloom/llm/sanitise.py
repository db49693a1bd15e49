"""Information-theoretic sanitisation of personal data (Sánchez and Batet, "C-sanitized", 2016).

Masking an address is not enough if a nearby word, such as a surname, always co-occurs with it.
An entity ``c`` has information content ``IC(c) = -log p(c)``, of which a term ``t`` reveals
``PMI(c; t) = log p(c, t) / (p(c) p(t))``, with probabilities estimated from document frequencies.
The ratio ``PMI / IC`` is the term's *disclosure*, which is 1 if the term never occurs without the entity.
A term whose disclosure reaches a threshold is generalised to a prefix if that prefix is below the
threshold, and is redacted otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.common import at_least
from termloom.llm.columns import Slicer, bind, with_slicer, coalesce_empty
from termloom.llm.detectors import PII_DETECTORS, Detector, find_mentions, has_mention
from termloom.llm.rows import packed, store, unpack_rows
from termloom.plans.storage import materialize_with_stats

REDACTION_PLACEHOLDER = "[REDACTED]"

_WORD_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")
_STEM_LENGTH = 3
_STEM_WILDCARD = "*"


def sanitise(
    documents: DataFrame,
    detectors: Sequence[Detector] = PII_DETECTORS,
    threshold: float = 0.95,
    min_texts: int = 3,
) -> DataFrame:
    """Mask the entities that ``detectors`` find in ``documents(text)``, along with the terms that disclose them.

    Each distinct lowercased match is a protected entity. A term is only masked in texts that mention an
    entity for which its disclosure is at least ``threshold``, so texts without entities are never changed.
    The term and entity must co-occur in at least ``min_texts`` distinct texts: a single co-occurrence
    may be chance, and exact duplicates add no evidence.

    Returns all input rows and columns plus ``sanitised`` and ``spans``, overwriting any columns with the
    same name. Each span has ``start`` and ``end`` in code points, ``kind`` (the detector's kind, or ``term``)
    and ``replacement``. Spans are sorted by start, then by detector order. They may overlap, and a span
    contained in an earlier one does not affect the output text. Null text is treated as empty, and long texts
    are scanned in full. Duplicate rows are each counted and get the same result. Empty input gives empty output.
    """
    if not detectors or not 0 < threshold <= 1:
        raise ValueError(
            "sanitising needs a detector and a threshold above 0 and up to 1"
        )
    docs = packed(documents, text=coalesce_empty("text")).withColumn(
        "text_key", F.unhex(F.sha2("text", 256))
    )
    has_pii = has_mention(F.col("text"), detectors)
    pii_texts = store(
        docs.where(has_pii)
        .groupBy("text_key", "text")
        .agg(F.count("*").alias("copies"))
    )
    mentions = store(find_mentions(pii_texts, detectors))
    disclosing_terms = store(
        _find_disclosing_terms(docs, pii_texts, mentions, threshold, min_texts)
    )
    spans = materialize_with_stats(
        _collect_spans(
            mentions, _find_term_mentions(pii_texts, disclosing_terms, len(detectors))
        ),
        store,
    )
    if spans.is_small:
        joined = docs.join(spans.broadcast_if_small(), "text_key", "left")
    else:
        # Rerun detection to keep texts without mentions out of the shuffle.
        docs_with_spans = docs.where(has_pii).join(spans.frame, "text_key")
        joined = docs_with_spans.unionByName(
            docs.where(~has_pii), allowMissingColumns=True
        )

    text = F.col("text")
    spans_col = F.col("spans")
    fields = ("start", "end", "kind", "replacement")
    output_spans = F.transform(
        spans_col, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    sanitised = F.when(spans_col.isNull(), text).otherwise(
        _redact_spans(text, spans_col)
    )
    return unpack_rows(
        joined, sanitised=sanitised, spans=F.coalesce(output_spans, F.array())
    )


def _stem(word: Column) -> Column:
    return F.concat(F.substring(word, 1, _STEM_LENGTH), F.lit(_STEM_WILDCARD))


def _extract_terms(text_col: str) -> Column:
    """Return the distinct lowercased words in a text, together with their stems."""
    words = F.transform(
        F.array_distinct(_WORD_DETECTOR.matches(F.col(text_col))), F.lower
    )
    return bind(words, lambda terms: F.array_union(terms, F.transform(terms, _stem)))


def _find_disclosing_terms(
    docs: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    threshold: float,
    min_texts: int,
) -> DataFrame:
    """Return the ``(text_key, term)`` pairs where the term discloses an entity in that text."""
    n_documents = float(max(docs.count(), 1))
    entities = store(_find_recurring_entities(pii_texts, mentions, min_texts))

    def reaches_threshold(n_both: Column) -> Column:
        pmi = F.log(n_both * n_documents / F.col("n_entity") / F.col("n_term"))
        return at_least(
            F.try_divide(pmi, F.log(n_documents / F.col("n_entity"))), threshold
        )

    # A term too common to disclose a text's most frequent entity cannot disclose its other entities either.
    max_entity_counts = entities.groupBy("text_key").agg(
        F.max("n_entity").alias("n_entity")
    )
    text_terms = store(
        pii_texts.join(max_entity_counts, "text_key").select(
            "text_key", "n_entity", _extract_terms("text").alias("terms")
        )
    )
    text_terms = text_terms.select(
        "text_key", "n_entity", F.explode("terms").alias("term")
    )
    candidates = (
        text_terms.groupBy("term")
        .count()
        .where(F.col("count") >= min_texts)
        .select("term")
    )
    rare_terms = text_terms.join(
        store(_count_document_frequencies(docs, candidates)), "term"
    ).where(reaches_threshold(F.col("n_entity")) | (F.col("n_entity") == n_documents))
    cooccurrences = store(entities.join(rare_terms.drop("n_entity"), "text_key"))
    disclosing_pairs = (
        cooccurrences.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .where((F.col("n_texts") >= min_texts) & reaches_threshold(F.col("n_both")))
    )
    return (
        cooccurrences.join(disclosing_pairs, ["entity", "term"], "left_semi")
        .select("text_key", "term")
        .distinct()
    )


def _count_document_frequencies(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the corpus-wide document frequency ``n_term`` of each ``term`` in ``candidates``.

    If the candidates are too large to broadcast, filter after aggregating, when each common word is a single row.
    """
    lookup = materialize_with_stats(candidates, store)
    terms = docs.select(F.explode(_extract_terms("text")).alias("term"))
    n_term = F.count("*").alias("n_term")
    if lookup.is_small:
        return (
            terms.join(lookup.broadcast_if_small(), "term", "left_semi")
            .groupBy("term")
            .agg(n_term)
        )
    return terms.groupBy("term").agg(n_term).join(lookup.frame, "term", "left_semi")


def _find_recurring_entities(
    pii_texts: DataFrame, mentions: DataFrame, min_texts: int
) -> DataFrame:
    """Return the text keys and document frequency of each ``entity`` found in at least ``min_texts`` texts.

    An entity is identified by a hash of its set of texts. Entities that always co-occur, such as the
    addresses in a mailing list, have identical statistics, so they share an id and are joined to terms only once.
    """
    distinct_mentions = mentions.select(
        "text_key", "kind", F.lower("value").alias("value")
    ).distinct()
    distinct_mentions = distinct_mentions.join(
        pii_texts.select("text_key", "copies"), "text_key"
    )
    entity_stats = distinct_mentions.groupBy("kind", "value").agg(
        F.bit_xor(F.xxhash64("text_key")).alias("entity"),
        F.sum("copies").alias("n_entity"),
        F.count("*").alias("n_texts"),
    )
    recurring = distinct_mentions.join(
        store(entity_stats.where(F.col("n_texts") >= min_texts)), ["kind", "value"]
    )
    return recurring.select("text_key", "copies", "entity", "n_entity").distinct()


def _find_term_mentions(
    pii_texts: DataFrame, disclosing_terms: DataFrame, kind_rank: int
) -> DataFrame:
    """Return every occurrence of a disclosing term, with its replacement."""
    words = find_mentions(
        pii_texts.join(disclosing_terms, "text_key", "left_semi"), [_WORD_DETECTOR]
    )
    matches = words.withColumn("term", F.lower("value")).join(
        disclosing_terms, ["text_key", "term"]
    )
    disclosing_stems = disclosing_terms.selectExpr(
        "text_key", "term AS stem", "true AS stem_discloses"
    )
    with_stems = matches.withColumn("stem", _stem(F.col("term"))).join(
        disclosing_stems, ["text_key", "stem"], "left"
    )
    can_generalise = F.col("stem_discloses").isNull() & (
        F.length("value") > _STEM_LENGTH
    )
    replacement = F.when(can_generalise, _stem(F.col("value"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    return with_stems.withColumns(
        {"replacement": replacement, "kind_rank": F.lit(kind_rank)}
    )


def _collect_spans(mentions: DataFrame, term_mentions: DataFrame) -> DataFrame:
    """Collect the sorted ``spans`` of each text. ``covered`` is the maximum end offset of the preceding spans."""
    fields = ["start", "kind_rank", "end", "kind", "replacement"]
    masked = mentions.withColumn(
        "replacement", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )
    window = Window.partitionBy("text_key").orderBy("start", "kind_rank")
    prev_max_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    spans = masked.select("text_key", *fields).union(
        term_mentions.select("text_key", *fields)
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct(*fields, "covered")))
    return (
        spans.withColumn("covered", prev_max_end)
        .groupBy("text_key")
        .agg(sorted_spans.alias("spans"))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def apply_replacements(slice_text: Slicer) -> Column:
        def render_segment(span: Column) -> Column:
            gap = slice_text(
                span["covered"], F.greatest(span["covered"], span["start"])
            )
            return F.when(
                span["end"] > span["covered"], F.concat(gap, span["replacement"])
            )

        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    return with_slicer(text, apply_replacements)

"""Redact personal data and the terms that could re-identify it, with DataFrame operations only.

Regular expressions detect the protected entities. Masking them is not enough if another term, such as a rare surname,
can re-identify them. Following Sanchez and Batet (*C-sanitized*, 2016), a term t discloses the fraction
``PMI(c; t) / IC(c)`` of the information in an entity c, with probabilities estimated from document frequencies over
the whole corpus. A term that discloses too much is generalised to its prefix if that is safe, and removed otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickcast.llm.expressions import (
    TERM_CHARACTERS,
    let,
    literal,
    prefix_scan,
    extract_terms,
)
from tickcast.operators.keys import salted_join
from tickcast.sources.scratch import materialize


@dataclass(frozen=True)
class EntityType:
    """A protected entity type: a Java regex, plus SQL expressions that validate and normalize each match (``hit``).

    ``hint`` is a cheap prefilter that must be true for every ``text`` containing a match.
    """

    name: str
    pattern: str
    valid: str = "true"
    entity: str = "lower(hit)"
    hint: str = "true"


_DIGITS_SQL = "regexp_replace(hit, '[^0-9]', '')"
_LUHN_TERMS_SQL = (
    "transform(split(reverse(digits), ''), (d, i) -> int(d) * (1 + i % 2))"
)
_LUHN_CHECK_SQL = f"aggregate({_LUHN_TERMS_SQL}, 0L, (total, term) -> total + term % 10 + term DIV 10) % 10 = 0"

# Lookbehinds and possessive quantifiers do not change the matches. They prevent quadratic time and stack overflows.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        valid="forall(split(hit, '[.]'), part -> coalesce(try_cast(part AS INT), 256) <= 255)",
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        valid=let(
            f"length(digits) BETWEEN 14 AND 19 AND {_LUHN_CHECK_SQL}",
            digits=_DIGITS_SQL,
        ),
        entity=_DIGITS_SQL,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
        entity=_DIGITS_SQL,
        hint="contains(text, '+')",
    ),
)

GENERALISED = "generalised"
REMOVED = "removed"


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to protect and the thresholds for redacting related terms.

    A term co-occurs with an entity if both appear anywhere in the same document. A pair must co-occur in at least
    ``min_documents`` documents; raise this to preserve rare terms that co-occur by chance. A term is unsafe if its
    disclosure is at least ``max_disclosure``, where 1 means that it never occurs without the entity. A generalised
    term keeps its first ``stem_characters`` characters.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    min_documents: int = 1
    max_disclosure: float = 0.9
    stem_characters: int = 3


def _span_sql(start: str, rank: int, end: str, kind: str, replacement: str) -> str:
    return f"struct({start} AS start, {rank} AS rank, {end} AS end, {kind} AS kind, {replacement} AS replacement)"


def _matches_sql(entity_type: EntityType) -> str:
    return f"IF(text IS NOT NULL AND {entity_type.hint}, regexp_extract_all(text, {literal(entity_type.pattern)}, 0), array())"


def _mentions_sql(entity_type: EntityType, rank: int) -> str:
    """Build SQL for the span and entity of each valid match. Offsets are cumulative sums of gap and match lengths."""
    span_sql = _span_sql(
        "ends[i] - length(hit)",
        rank,
        "ends[i]",
        literal(entity_type.name),
        literal(f"[{entity_type.name.upper()}]"),
    )
    mention_sql = (
        f"struct({span_sql} AS span, concat('{rank}:', {entity_type.entity}) AS entity)"
    )
    valid_mentions_sql = let(
        f"array_compact(transform(hits, (hit, i) -> IF({entity_type.valid}, {mention_sql}, NULL)))",
        gaps=f"split(text, {literal(entity_type.pattern)})",
        ends=prefix_scan("transform(hits, (hit, i) -> length(gaps[i]) + length(hit))"),
    )
    return let(
        f"IF(size(hits) = 0, array(), {valid_mentions_sql})",
        hits=_matches_sql(entity_type),
    )


def _extract_entities(pii_docs: DataFrame) -> DataFrame:
    """Return ``id, entity, with_entity``: the entities in each document and their document frequencies.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one representative is
    kept. A document listing thousands of addresses is therefore joined with its terms only once.
    """
    mentions = pii_docs.selectExpr(
        "id", "explode(array_distinct(mentions.entity)) AS entity"
    )
    doc_set_signature = [
        count("*").alias("with_entity"),
        F.min("id").alias("first"),
        bit_xor(xxhash64("id")).alias("digest"),
    ]
    entity_groups = (
        mentions.groupBy("entity")
        .agg(*doc_set_signature)
        .groupBy("with_entity", "first", "digest")
    )
    representatives = entity_groups.agg(F.min("entity").alias("entity")).select(
        "entity", "with_entity"
    )
    return materialize(
        salted_join(mentions, representatives, ["entity"], spread_by="id"), "entities"
    )


def _find_disclosing_terms(
    doc_terms: DataFrame,
    entities: DataFrame,
    num_docs: int,
    min_support: int,
    threshold: float,
) -> DataFrame:
    """Return each ``term`` whose disclosure of some entity is at least ``threshold``.

    ``doc_terms`` must contain distinct ``id, term, with_term`` rows.
    """

    def meets_thresholds(count_column: str) -> Column:
        # PMI(c; t) = IC(c) + log p(c | t). An entity that occurs in every document has zero information content.
        disclosure_sql = f"1 + try_divide(log(least({count_column} / with_term, 1)), log({num_docs} / with_entity))"
        return (expr(count_column) >= min_support) & (
            expr(f"coalesce({disclosure_sql}, 0)") >= threshold
        )

    # Before counting, prune pairs that would be safe even if the term occurred in all of the entity's documents.
    candidate_pairs = doc_terms.join(entities, "id").filter(
        meets_thresholds("with_entity")
    )
    cooccurrences = candidate_pairs.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(count("*").alias("with_both"))
    return cooccurrences.filter(meets_thresholds("with_both")).select("term").distinct()


def _find_unsafe_terms(
    texts: DataFrame, doc_terms: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``term, kind, replacement`` for each term in ``doc_terms`` (``id, term``) that violates ``policy``."""
    corpus_terms = texts.selectExpr(
        f"explode(array_distinct({extract_terms('text')})) AS term"
    )
    doc_frequencies = materialize(
        corpus_terms.groupBy("term").agg(count("*").alias("with_term")), "term-counts"
    )
    num_docs = texts.count()
    stem = left("term", lit(policy.stem_characters))
    disclosing_terms = _find_disclosing_terms(
        doc_terms.join(doc_frequencies, "term"),
        entities,
        num_docs,
        policy.min_documents,
        policy.max_disclosure,
    )
    unsafe_terms = materialize(
        disclosing_terms.withColumn("stem", stem), "disclosing-terms"
    )
    # A stem's most frequent term gives a lower bound on its document frequency, so this errs towards removal.
    stem_frequencies = doc_frequencies.groupBy(stem.alias("stem")).agg(
        F.max("with_term").alias("with_term")
    )
    candidate_stems = materialize(
        stem_frequencies.join(unsafe_terms, "stem", "left_semi"), "stem-counts"
    )
    doc_stems = (
        doc_terms.select("id", stem.alias("stem"))
        .join(candidate_stems, "stem")
        .withColumnRenamed("stem", "term")
        .distinct()
    )
    unsafe_stems = _find_disclosing_terms(
        doc_stems, entities, num_docs, 1, policy.max_disclosure
    )
    classified_terms = unsafe_terms.join(
        unsafe_stems.selectExpr("term AS stem", "false AS safe"), "stem", "left"
    ).fillna(True, "safe")
    return classified_terms.selectExpr(
        "term",
        f"IF(safe, '{GENERALISED}', '{REMOVED}') AS kind",
        f"IF(safe, concat(stem, '*'), '[{REMOVED.upper()}]') AS replacement",
    )


def _with_term_spans(rank: int) -> str:
    """Build SQL that merges entity spans with the spans of ``unsafe`` terms outside them, in sorted order."""
    # Bucket the terms by hash to avoid a full scan per word in documents with thousands of unsafe terms.
    bucket_sql = "shelves[pmod(hash(word), size(shelves))]"
    span_sql = _span_sql(
        "ends[i] - length(piece)", rank, "ends[i]", "entry.kind", "entry.replacement"
    )
    term_spans_sql = let(
        f"transform(filter({bucket_sql}, entry -> entry.term = word), entry -> {span_sql})",
        word="lower(piece)",
    )
    return let(
        f"filter(merged, (span, i) -> span.rank < {rank} OR i = 0 OR span.start >= covered[i - 1])",
        width="int(sqrt(size(unsafe)))",
        shelves="transform(sequence(0, width - 1), n -> filter(unsafe, entry -> pmod(hash(entry.term), width) = n))",
        pieces=f"regexp_extract_all(text, {literal(f'[{TERM_CHARACTERS}]+|[^{TERM_CHARACTERS}]+')}, 0)",
        ends=prefix_scan("transform(pieces, piece -> length(piece))"),
        merged=f"sort_array(concat(spans, flatten(transform(pieces, (piece, i) -> {term_spans_sql}))))",
        covered=prefix_scan("merged.end", "greatest({}, {})"),
    )


def _locate(docs: DataFrame, passthrough: Column, policy: RedactionPolicy) -> DataFrame:
    """Return ``row, text, spans`` per document. Only documents that mention an entity are materialized and shuffled."""
    rows = docs.select(passthrough.alias("row"), col("text").cast("string"))
    has_pii = " OR ".join(
        f"exists({_matches_sql(entity_type)}, hit -> {entity_type.valid})"
        for entity_type in policy.kinds
    )
    mentions_sql = ", ".join(
        _mentions_sql(entity_type, rank)
        for rank, entity_type in enumerate(policy.kinds)
    )
    pii_docs = rows.filter(has_pii).selectExpr(
        "*", f"concat({mentions_sql}) AS mentions"
    )
    pii_docs = materialize(
        pii_docs.withColumn("id", monotonically_increasing_id()), "mentions"
    )

    doc_terms = materialize(
        pii_docs.selectExpr(
            "id", f"explode(array_distinct({extract_terms('text')})) AS term"
        ),
        "held-terms",
    )
    unsafe_terms = materialize(
        _find_unsafe_terms(
            rows.select("text"), doc_terms, _extract_entities(pii_docs), policy
        ),
        "unsafe-terms",
    )
    term_entries = expr("collect_list(struct(term, kind, replacement)) AS unsafe")
    unsafe_terms_by_doc = (
        doc_terms.join(unsafe_terms, "term").groupBy("id").agg(term_entries)
    )
    docs_with_spans = (
        pii_docs.selectExpr("id", "row", "text", "sort_array(mentions.span) AS spans")
        .join(unsafe_terms_by_doc, "id", "left")
        .selectExpr(
            "row",
            "text",
            f"IF(unsafe IS NULL, spans, {_with_term_spans(len(policy.kinds))}) AS spans",
        )
    )
    clean_docs = rows.filter(f"({has_pii}) IS NOT TRUE")
    return docs_with_spans.unionByName(clean_docs.selectExpr("*", "array() AS spans"))


def find_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id, spans`` for each row of ``docs``, regardless of id. Duplicate rows count as separate documents.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``replacement``. Spans are sorted by
    start, then by entity type order. Each type takes its leftmost non-overlapping matches and drops the invalid
    ones; spans of different types may overlap. A text that is null, empty or mentions no entity has no spans.
    """
    return _locate(docs, struct("doc_id"), policy).select("row.doc_id", "spans")


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans from :func:`find_spans` in ``text``, preserving all rows and columns of ``docs``.

    Overlapping spans are merged and use the first span's replacement. If given, ``length_column`` is recomputed for
    redacted texts. Rows without spans, such as those with a null text, are unchanged.
    """
    gap_sql = "array_join(slice(characters, done + 1, span.start - done), '')"
    segment_sql = let(
        f"IF(span.start < done, '', concat({gap_sql}, span.replacement))",
        done="IF(i = 0, 0, covered[i - 1])",
    )
    redacted_text_sql = let(
        f"concat(array_join(transform(spans, (span, i) -> {segment_sql}), ''), substring(text, array_max(covered) + 1))",
        characters="split(text, '')",
        covered=prefix_scan("spans.end", "greatest({}, {})"),
    )
    docs_with_spans = _locate(docs, struct("*").withField("text", lit("")), policy)
    row = col("row").withField("text", col("text"))
    if length_column:
        length = when(col("changed"), F.length("text")).otherwise(
            col("row")[length_column]
        )
        row = row.withField(length_column, length)
    redacted_docs = docs_with_spans.selectExpr(
        "row",
        "size(spans) > 0 AS changed",
        f"IF(size(spans) = 0, text, {redacted_text_sql}) AS text",
    )
    return redacted_docs.select(inline(array(row)))

"""Find licence notices by an exact set-similarity join (Xiao et al., *PPJoin*, 2008), with DataFrame operations only.

A block of text matches a template if it contains at least a given fraction of the template's distinct words. Blocks
are sliding windows: the stride is the template length rounded up to a power of two, and the block size is twice the
stride. Every notice is therefore fully contained in some block, regardless of line wrapping.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, broadcast, collect_set, size, struct

from tickcast.llm.expressions import DOCUMENT_KEY, let, literal
from tickcast.llm.license_templates import PHRASES, TEMPLATES, VARIANTS

LabelledTexts = Sequence[tuple[str, str]]

MIN_CONTAINMENT = 0.9

# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 200_000

# Digits, a-z and all non-ASCII characters. The JVM tests the ranges in order, so the most common comes first.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_sql(search_words: Iterable[str]) -> str:
    """Build SQL that tokenizes ``text`` so that tokens match ``search_words`` as if only A-Z were lowercased.

    ``lower`` is much faster than ``translate``, but also changes non-ASCII letters. These all remain non-ASCII,
    except the Kelvin sign, so they do not affect matches against ASCII-only search words.
    """
    if all(word.isascii() for word in search_words):
        sanitized_sql = "replace(coalesce(text, ''), '\N{KELVIN SIGN}', '\N{REPLACEMENT CHARACTER}')"
        # An explicit collation makes the result independent of the JVM locale.
        lowercase_sql = (
            f"collate(lower(collate({sanitized_sql}, 'UNICODE')), 'UTF8_BINARY')"
        )
    else:
        lowercase_sql = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_sql}, {literal(_WORD_PATTERN)}, 0)"


def _literal_list_sql(words: Sequence[str]) -> str:
    return ", ".join(map(literal, words))


def _stride(words: Sequence[str]) -> int:
    return 1 << (len(words) - 1).bit_length()


def _sort_by_frequency(docs: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the template vocabulary by ascending frequency in ``docs``. Other words cannot contribute to an overlap."""
    occurrences = docs.selectExpr(
        f"explode({_tokenize_sql(vocabulary)}) AS word"
    ).filter(f"word IN ({_literal_list_sql(vocabulary)})")
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _template_sets(
    templates: Sequence[tuple[str, list[str]]],
    ranked_words: list[str],
    min_containment: float,
) -> list[dict]:
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words, start=1)}
    return [
        {
            "template": template_id,
            "label": label,
            "stride": _stride(words),
            "wanted": sorted({rank_by_word[word] for word in words}),
            "needed": max(1, math.ceil(min_containment * len(set(words)) - 1e-9)),
        }
        for template_id, (label, words) in enumerate(templates)
    ]


def _prefix_tokens(template: dict) -> list[int]:
    """Return the template's prefix: the ranks of its rarest words, at least one of which is in any matching block."""
    return template["wanted"][: len(template["wanted"]) - template["needed"] + 1]


def _build_blocks(
    docs: DataFrame, template_sets: list[dict], ranked_words: list[str]
) -> DataFrame:
    """Return one row per block, with its sorted template word ranks and the minimum overlap for its stride."""
    prefix_words = sorted(
        {
            ranked_words[rank - 1]
            for template in template_sets
            for rank in _prefix_tokens(template)
        }
    )
    min_overlap_by_stride = {
        t["stride"]: t["needed"]
        for t in sorted(template_sets, key=lambda template: -template["needed"])
    }
    strides_sql = ", ".join(
        f"struct({stride} AS stride, {min_overlap} AS least)"
        for stride, min_overlap in min_overlap_by_stride.items()
    )
    ranks_sql = f"transform(words, w -> IF(w IN ({_literal_list_sql(ranked_words)}), array_position(array({_literal_list_sql(ranked_words)}), w), NULL))"
    words_sql = _tokenize_sql(ranked_words)
    candidate_ranks_sql = let(
        f"IF(exists(words, w -> w IN ({_literal_list_sql(prefix_words)})), array({ranks_sql}), NULL)",
        words=words_sql,
    )
    block_ranks_sql = "sort_array(array_except(slice(ranks, first_word + 1, 2 * stride), array(NULL)))"
    return (
        docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
        .selectExpr("document", f"explode({candidate_ranks_sql}) AS ranks")
        .selectExpr("*", f"inline(array({strides_sql}))")
        .selectExpr(
            "*",
            "explode(sequence(0, greatest(size(ranks) - stride - 1, 0), stride)) AS first_word",
        )
        .selectExpr(
            "document",
            "stride",
            "least",
            "first_word",
            f"explode(array({block_ranks_sql})) AS held",
        )
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``document, first_word, block_words, template, label, containment`` for each block-template match.

    ``templates`` are (label, text) pairs with at least one word each, and ``template`` is an index into them.
    ``document`` contains the ``doc_id`` and a digest of the text. Null and empty texts produce no blocks, and
    duplicate rows produce duplicate matches. The filters cause no false negatives, and no text is shuffled.
    """
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if (
        not all(words for _, words in tokenized_templates)
        or not 0
        < sum(len(words) for _, words in tokenized_templates)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Each template needs a word, and together they may have {MAX_TEMPLATE_WORDS}"
        )
    ranked_words = _sort_by_frequency(
        docs, sorted({word for _, words in tokenized_templates for word in words})
    )
    template_sets = _template_sets(tokenized_templates, ranked_words, min_containment)
    templates_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(template_sets)
    )
    prefixes_sql = (
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)"
    )
    prefix_index = templates_df.selectExpr("template", "stride", "needed", prefixes_sql)

    blocks = _build_blocks(docs, template_sets, ranked_words).filter(
        "size(held) >= least"
    )
    probes = blocks.selectExpr(
        "*", "posexplode(slice(held, 1, size(held) - least + 1)) AS (held_at, rank)"
    )
    length_filter = "size(held) >= needed"
    positional_filter = "size(held) - held_at >= needed"
    candidates = (
        probes.join(broadcast(prefix_index), ["stride", "rank"])
        .filter(length_filter)
        .filter(positional_filter)
    )
    # Verify each pair only at its rarest shared word, which deduplicates pairs without a shuffle.
    return (
        candidates.join(
            broadcast(templates_df.select("template", "label", "wanted")), "template"
        )
        .filter(
            "NOT arrays_overlap(slice(held, 1, held_at), slice(wanted, 1, wanted_at))"
        )
        .withColumn("overlap", size(array_intersect("held", "wanted")))
        .filter("overlap >= needed")
        .selectExpr(
            "document",
            "first_word",
            "2 * stride AS block_words",
            "template",
            "label",
            "overlap / size(wanted) AS containment",
        )
    )


def _filter_most_specific(
    matches: DataFrame, variants: LabelledTexts, widest_block: int
) -> DataFrame:
    """Deduplicate ``matches`` and drop those that overlap a match for a variant of their licence."""
    neighbour_window = (
        Window.partitionBy("document")
        .orderBy("first_word")
        .rangeBetween(-widest_block, widest_block)
    )
    nearby_matches = collect_set(struct("label", "first_word", "block_words")).over(
        neighbour_window
    )
    variant_pairs_sql = ", ".join(
        f"array({_literal_list_sql(pair)})" for pair in variants
    )
    is_variant = f"array_contains(CAST(array({variant_pairs_sql}) AS ARRAY<ARRAY<STRING>>), array(rival.label, label))"
    overlaps = "rival.first_word < first_word + block_words AND first_word < rival.first_word + rival.block_words"
    is_superseded = f"exists(rivals, rival -> {is_variant} AND {overlaps})"
    return (
        matches.distinct()
        .withColumn("rivals", nearby_matches)
        .filter(f"NOT {is_superseded}")
        .drop("rivals")
    )


def _phrase_positions_sql(label: str, phrase: str) -> str:
    words = _tokenize(phrase)
    is_phrase_start = f"w = {literal(words[0])} AND slice(words, i + 1, {len(words)}) = array({_literal_list_sql(words)})"
    positions_sql = f"transform(words, (w, i) -> IF({is_phrase_start}, struct(bigint(i) AS word, {literal(label)} AS label), NULL))"
    return f"IF(array_contains(words, {literal(words[0])}), array_compact({positions_sql}), array())"


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
    variants: LabelledTexts = VARIANTS,
) -> DataFrame:
    """Return ``doc_id, n_words, phrases, labels, score`` for each row of ``docs``, including null and duplicate ids.

    ``phrases`` lists the zero-based ``word`` offset and ``label`` of every licence mention. ``labels`` is the sorted,
    distinct union of those labels and the matching templates' labels. If a licence and one of its ``variants`` match
    in overlapping blocks, only the variant is kept, so an LGPL notice is not also labelled GPL. ``score`` is the
    highest containment among the remaining matches, or 0 if there are none. Null text is treated as empty.
    """
    positions_sql = ", ".join(
        _phrase_positions_sql(label, phrase) for label, phrase in phrases
    )
    words_sql = _tokenize_sql(
        word for _, phrase in phrases for word in _tokenize(phrase)
    )
    summary_sql = let(
        f"array(struct(bigint(size(words)) AS n_words, concat({positions_sql}) AS phrases))",
        words=words_sql,
    )
    phrase_summary = docs.selectExpr(
        f"{DOCUMENT_KEY} AS document", f"inline({summary_sql})"
    )
    matches = find_matching_blocks(docs, templates, min_containment)
    template_summary = (
        _filter_most_specific(
            matches,
            variants,
            widest_block=2 * max(_stride(_tokenize(text)) for _, text in templates),
        )
        .groupBy("document")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("best"))
    )
    return phrase_summary.join(template_summary, "document", "left").selectExpr(
        "document.doc_id",
        "n_words",
        "sort_array(phrases) AS phrases",
        "sort_array(array_union(phrases.label, coalesce(matched, array()))) AS labels",
        "coalesce(best, 0D) AS score",
    )

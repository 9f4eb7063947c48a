"""Licence detection using the Dice coefficient of word bigrams between text spans and templates.

The templates are embedded in the query plan as literals, so a scan needs no join or shuffle and
runs no Python on the executors.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.columns import is_true
from plinth.llm.expressions import (
    large_literal,
    let,
    pair_hashes,
    select_texts,
    drop_first,
)
from plinth.llm.licence_templates import FAMILIES, TEMPLATES, Template

# Captures each licence id in an SPDX expression, without version qualifiers or WITH exceptions.
_SPDX_ITEM = (
    r"(?:spdx-license-identifier:|\G(?!\A)[ )]+(?:with +[\w.-]+[ )]+)?(?:or|and)(?=[ (]))"
    r"[ \t(]*([\w.-]+?)(?:-only|-or-later|\+)?(?![\w.+-])"
)
_URL_PATTERN = r"https?://\S+"
# Captures a word, or a version number without its trailing ".0".
_WORD_PATTERN = r"([\p{L}\p{N}]++(?:\.(?!0(?!\p{N}))\p{N}++){0,3})(?:\.0)?"
_ROUNDING_ERROR = 1e-9

_PREPARED_TEMPLATES_SCHEMA = """array<struct<
    licence: string, narrower: array<string>, bigrams: array<long>, marks: array<array<long>>,
    needed: int, reach: int
>>"""
_SUMMARY_FIELDS = ("is_family", "minus_shared", "minus_dice", "licence", "narrower")


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple] = TEMPLATES,
    min_dice: float = 0.8,
    families: Mapping[str, Collection[str]] = FAMILIES,
) -> DataFrame:
    """Return ``doc_id``, the primary ``licence``, its ``dice`` and all ``licences`` for each row.

    ``templates`` are tuples with the fields of ``Template``. Documents and templates are normalised
    to ignore case, punctuation, layout, URLs and the spelling of "license". Each template is
    compared with every span of consecutive words within its size bounds, up to
    ``(2 - min_dice) / min_dice`` times its length. A span matches if it scores at least
    ``min_dice`` and contains the text that distinguishes the licence from related ones:

    * all of the template's ``names``, such as the title and the version;
    * for a section of a long licence, some wording missing from each related licence. A section
      that licences share verbatim resolves to the smallest of ``families`` containing them all.

    A span that mostly overlaps a better match is dropped, and a family is omitted if one of its
    members is listed. The primary licence is the listed one whose match shares the most bigrams,
    with families ranked last. Ties are broken by the higher coefficient, then by name.

    A text with no match, including a null or empty one, yields null, null and an empty list. Texts
    are never truncated, and scan time is linear in their length. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    prepared = list(
        _prepare_templates(docs.sparkSession, templates, families, min_dice)
    )
    vocabulary = {bigram for template in prepared for bigram in template["bigrams"]}
    num_buckets = max(len(vocabulary), 1)
    bigram_buckets, template_buckets = (
        [[] for _ in range(num_buckets)] for _ in range(2)
    )
    for bigram in vocabulary:
        bigram_buckets[bigram % num_buckets].append(bigram)
    for template_id, template in enumerate(prepared):
        for bigram in template.pop("filed_under"):
            template_buckets[bigram % num_buckets].append(template_id)

    def get_bucket(buckets: list, element_type: str, bigram: Column) -> Column:
        return large_literal(buckets, f"array<array<{element_type}>>")[
            F.pmod(bigram, F.lit(num_buckets)).cast("int")
        ]

    def in_vocabulary(bigram: Column) -> Column:
        return F.array_contains(get_bucket(bigram_buckets, "long", bigram), bigram)

    def find_candidate_templates(doc_bigrams: Column) -> Column:
        template_ids = F.flatten(
            F.transform(
                doc_bigrams, lambda bigram: get_bucket(template_buckets, "int", bigram)
            )
        )
        all_templates = large_literal(prepared, _PREPARED_TEMPLATES_SCHEMA)
        candidates = F.transform(
            F.array_distinct(template_ids), lambda i: all_templates[i]
        )
        return F.filter(
            candidates, lambda template: _is_within_bounds(template, doc_bigrams)
        )

    def find_matches(bigrams: Column) -> Column:
        candidates = let(
            F.array_distinct(F.filter(bigrams, in_vocabulary)), find_candidate_templates
        )
        spans = F.flatten(
            F.transform(
                candidates, lambda template: _find_matching_spans(template, bigrams)
            )
        )
        return let(
            F.filter(spans, lambda span: -span["minus_dice"] >= min_dice),
            _resolve_overlaps,
        )

    matches = let(let(_tokenize(F.col("text")), _hash_bigrams), find_matches)
    # explode() is an optimiser barrier: downstream filters cannot make Spark scan a text twice.
    scanned = select_texts(docs).select(
        "doc_id", F.explode(F.array(matches)).alias("matches")
    )
    primary_match = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        primary_match["licence"].alias("licence"),
        (-primary_match["minus_dice"]).alias("dice"),
        F.sort_array(F.array_distinct("matches.licence")).alias("licences"),
    )


def _tokenize(text: Column) -> Column:
    def expand_spdx_expressions(normalised: Column) -> Column:
        expanded = F.regexp_replace(normalised, _SPDX_ITEM, " spdx $1 spdx ")
        return F.when(normalised.contains("spdx-"), expanded).otherwise(normalised)

    normalised = let(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        expand_spdx_expressions,
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalised, _URL_PATTERN, ""), F.lit(_WORD_PATTERN), 1
    )


def _hash_bigrams(words: Column) -> Column:
    return pair_hashes(words, drop_first(words))


def _prepare_templates(
    spark: SparkSession,
    templates: Sequence[tuple],
    families: Mapping[str, Collection[str]],
    min_dice: float,
) -> Iterator[dict]:
    """Yield each template's bigrams and bounds, tokenized and hashed the same way as documents.

    A match must share ``needed`` bigrams within a window of ``reach`` bigrams, including one from
    each set in ``marks``. It therefore always contains one of the index keys in ``filed_under``.
    """
    templates = [Template(*fields) for fields in templates]
    text_by_licence = defaultdict(str)
    for template in templates:
        text_by_licence[template.licence] += f"{template.wording}\n"
    texts = {text for entry in templates for text in (entry.wording, *entry.names)}
    texts = large_literal([*texts, *text_by_licence.values()], "array<string>")
    texts_df = spark.range(1, numPartitions=1).select(F.explode(texts))
    texts_df = texts_df.withColumn("words", _tokenize(F.col("col"))).select(
        "*", _hash_bigrams(F.col("words"))
    )
    bigrams_by_text, rarity = {}, {}
    for text, words, bigrams in texts_df.collect():
        bigrams_by_text[text] = bigrams
        rarity |= zip(
            bigrams, (len(first) * len(second) for first, second in pairwise(words))
        )
    bigrams_by_licence = {
        licence: set(bigrams_by_text[text]) for licence, text in text_by_licence.items()
    }

    for licence, wording, names, is_section in templates:
        template_bigrams = set(bigrams_by_text[wording])
        min_overlap = max(
            math.ceil(
                len(template_bigrams) * min_dice / (2 - min_dice) - _ROUNDING_ERROR
            ),
            1,
        )
        required_sets = [{bigram} for name in names for bigram in bigrams_by_text[name]]
        # Bigrams of long words are the least likely to occur in unrelated texts.
        rarest = sorted(template_bigrams, key=rarity.get)[min_overlap - 1 :]
        index_keys = max(
            required_sets, key=lambda required: rarity[min(required)], default=rarest
        )
        if is_section and licence not in families:
            related = (
                name
                for name, other in bigrams_by_licence.items()
                if len(template_bigrams & other) >= min_overlap
            )
            missing_bigrams = {
                name: template_bigrams - bigrams_by_licence[name] for name in related
            }
            required_sets += filter(None, missing_bigrams.values())
            licence = _find_common_family(
                {name for name in missing_bigrams if not missing_bigrams[name]},
                families,
            )
        if template_bigrams and licence:
            members = set(families.get(licence, ()))
            subfamilies = {name for name in families if set(families[name]) < members}
            max_span_length = len(bigrams_by_text[wording]) * (2 - min_dice) / min_dice
            yield {
                "licence": licence,
                "narrower": sorted(members | subfamilies),
                "bigrams": sorted(template_bigrams),
                "marks": list(map(sorted, required_sets)),
                "needed": min_overlap,
                "reach": int(max_span_length + _ROUNDING_ERROR),
                "filed_under": index_keys,
            }


def _find_common_family(
    licences: set[str], families: Mapping[str, Collection[str]]
) -> str | None:
    if len(licences) == 1:
        return min(licences)
    common_families = (
        name for name, members in families.items() if licences <= set(members)
    )
    return min(common_families, key=lambda name: len(families[name]), default=None)


def _is_within_bounds(template: Column, bigrams: Column) -> Column:
    """Check that ``bigrams`` meet the template's minimum overlap and required bigram sets."""
    return (
        (F.size(bigrams) >= template["needed"])
        & F.forall(
            template["marks"], lambda required: F.arrays_overlap(bigrams, required)
        )
        & (
            F.size(F.array_intersect(bigrams, template["bigrams"]))
            >= template["needed"]
        )
    )


def _find_matching_spans(template: Column, bigrams: Column) -> Column:
    """Return the best span for each start position whose window overlaps the template enough.

    Adding a template bigram (a hit) never lowers the coefficient, and adding any other never raises
    it. The best span therefore ends at a hit and starts at the first of a series of consecutive
    hits, unless that would exceed the maximum span length.
    """
    template_bigrams = template["bigrams"]
    max_span_length = template["reach"]

    def get_window(start: Column, num_blocks: int = 1) -> Column:
        return F.slice(bigrams, start + 1, num_blocks * max_span_length)

    def may_match(window: Column) -> Column:
        return let(
            window, lambda window_bigrams: _is_within_bounds(template, window_bigrams)
        )

    def find_candidate_starts(block_start: Column) -> Column:
        def get_hit_position(bigram: Column, i: Column) -> Column:
            return F.when(
                F.array_contains(template_bigrams, bigram), block_start + i
            ).otherwise(-1)

        def is_candidate_start(hits: Column, start: Column, i: Column) -> Column:
            has_enough_hits = (
                F.get(hits, i + template["needed"] - 1) < start + max_span_length
            )
            follows_hit = F.get(hits, i - 1).eqNullSafe(start - 1)
            can_start = ~follows_hit | F.array_contains(
                template_bigrams, F.get(bigrams, start + max_span_length - 1)
            )
            return (
                (start < block_start + max_span_length)
                & is_true(has_enough_hits & can_start)
                & may_match(get_window(start))
            )

        hit_positions = F.array_remove(
            F.transform(get_window(block_start, 2), get_hit_position), -1
        )
        return let(
            hit_positions,
            lambda hits: F.filter(
                hits, lambda start, i: is_candidate_start(hits, start, i)
            ),
        )

    def find_best_span(start: Column) -> Column:
        # Both arrays are ordered by first occurrence, so their prefixes represent shorter spans.
        def select_best_prefix(window_bigrams: Column, shared: Column) -> Column:
            def find_first_position(required: Column) -> Column:
                return F.array_position(
                    shared, F.array_intersect(shared, required)[0]
                ).cast("int")

            def score_prefix(bigram: Column, i: Column) -> Column:
                dice = (
                    2
                    * (i + 1)
                    / (
                        F.array_position(window_bigrams, bigram)
                        + F.size(template_bigrams)
                    )
                )
                return F.struct((-dice).alias("minus_dice"), i.alias("n"))

            min_prefix_length = F.coalesce(
                F.array_max(F.transform(template["marks"], find_first_position)),
                F.lit(1),
            )
            return let(
                F.array_min(
                    F.slice(
                        F.transform(shared, score_prefix),
                        min_prefix_length,
                        max_span_length,
                    )
                ),
                lambda best: F.struct(
                    start.alias("start"),
                    (F.size(template["narrower"]) > 0).alias("is_family"),
                    best["minus_dice"].alias("minus_dice"),
                    (-best["n"] - 1).alias("minus_shared"),
                    template["licence"].alias("licence"),
                    template["narrower"].alias("narrower"),
                    (
                        start + F.array_position(get_window(start), shared[best["n"]])
                    ).alias("stop"),
                ),
            )

        return let(
            F.array_distinct(get_window(start)),
            lambda window: let(
                F.array_intersect(window, template_bigrams),
                lambda shared: select_best_prefix(window, shared),
            ),
        )

    # A span covers at most two adjacent blocks, so most blocks can be pruned up front.
    block_starts = F.sequence(F.lit(0), F.size(bigrams), max_span_length)
    block_starts = F.filter(
        block_starts, lambda block_start: may_match(get_window(block_start, 2))
    )
    return F.transform(
        F.flatten(F.transform(block_starts, find_candidate_starts)), find_best_span
    )


def _resolve_overlaps(runs: Column) -> Column:
    """Resolve overlapping spans in one pass and return the remaining matches, primary first."""

    def select_fields(span: Column, *names: str) -> Column:
        return F.struct(*(span[name].alias(name) for name in names))

    def is_suppressed_by(span: Column, other: Column) -> Column:
        overlap = F.least(span["stop"], other["stop"]) - F.greatest(
            span["start"], other["start"]
        )
        rank_fields = ("is_family", "minus_dice", "minus_shared", "licence")
        is_no_better = select_fields(other, *rank_fields) <= select_fields(
            span, *rank_fields
        )
        return is_no_better & (2 * overlap > span["stop"] - span["start"])

    def make_state(last: Column, kept: Column) -> Column:
        return F.struct(last.alias("last"), kept.alias("kept"))

    def flush_last(acc: Column) -> Column:
        return F.array_union(
            acc["kept"], F.array(select_fields(acc["last"], *_SUMMARY_FIELDS))
        )

    def merge(acc: Column, span: Column) -> Column:
        return (
            F.when(is_suppressed_by(span, acc["last"]), acc)
            .when(is_suppressed_by(acc["last"], span), make_state(span, acc["kept"]))
            .otherwise(make_state(span, flush_last(acc)))
        )

    def drop_redundant_families(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match: ~F.arrays_overlap(match["narrower"], matches["licence"]),
        )

    empty_matches = F.transform(
        F.slice(runs, 1, 0), lambda span: select_fields(span, *_SUMMARY_FIELDS)
    )
    resolved = F.aggregate(
        F.sort_array(runs),
        make_state(F.array_min(runs), empty_matches),
        merge,
        flush_last,
    )
    return F.when(
        F.size(runs) > 0, F.sort_array(let(resolved, drop_redundant_families))
    ).otherwise(empty_matches)

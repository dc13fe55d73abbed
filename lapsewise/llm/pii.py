"""Detect PII by bootstrapping context patterns from validated matches.

Strict recognisers find e-mail addresses, IPv4 addresses, card numbers and international phone numbers,
which serve as seeds. Every identifier-like string in the corpus is an *instance*, and the surrounding words
form its *patterns*. On the bipartite graph between the two, a pattern is scored by the mean confidence of its
instances. An unlabelled instance takes the confidence of its best trusted pattern, which may in turn make more
patterns trusted. For example, "call me on" propagates the label of ``+44 20 7946 0018`` to a number written
without a country code.

Only distinct instances are counted, so duplicate documents do not inflate support.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.corpus import bind_once, text_or_empty
from lapsewise.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from lapsewise.runtime import checkpoint

CONTEXT_CHARS = 64
# Confidences are stored as integer thousandths so that sums do not depend on row order.
MAX_CONFIDENCE = 1000

# Matches a group of digits with separators, or a token of six or more characters containing a digit or an @.
IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@:-])"
    r"(?:\+?\(?[0-9][\x20().0-9-]{4,}[0-9](?![\w@]|[.:-]\w)|(?=[A-Za-z_.%+:-]*+[0-9@])\w[\w.%+@:-]{4,}\w)"
)
# User-supplied seeds are looked up by token, and match only where they do not start or end inside a word.
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|\S"
_WORD_BOUNDARY_PATTERN = r"(?!(?<=[\p{L}\p{N}])[\p{L}\p{N}])"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MATCHES_SCHEMA = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    A match of ``pattern`` that passes ``valid`` is a validated match. ``plausible`` determines which other
    strings may be labelled from context; it never readmits a match that failed validation.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    plausible: Callable[[Column], Column]


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    doubled = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            doubled,
            F.lit(0),
            lambda total, n: total + F.when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and avoid stack
# overflows on long runs of characters.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid=lambda value: F.lit(True),
        plausible=lambda value: value.contains("@"),
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        plausible=lambda value: value.rlike(
            r"^[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{0,4}){2,7}$"
        ),
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        valid=lambda value: _has_digit_count(value, 16, 19) & _passes_luhn(value),
        plausible=lambda value: value.rlike(r"^[0-9\x20-]+$")
        & _has_digit_count(value, 12, 15)
        & _passes_luhn(value),
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=lambda value: _has_digit_count(value, 8, 15),
        plausible=lambda value: value.rlike(r"^(?!([0-9]+\.){3}[0-9]+$)[\x20().0-9-]+$")
        & _has_digit_count(value, 7, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern, and the regex that selects candidate instances.

    A pattern needs ``min_support`` labelled instances of one kind. Its confidence is the sum of their confidences
    divided by its total instance count plus one, so confidence decays with each iteration. Iteration continues until
    nothing new is found, or up to ``max_steps`` if set. Broaden ``identifier`` to discover other formats, such as
    usernames.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    max_steps: int | None = None
    identifier: str = IDENTIFIER_PATTERN

    def discover(self, graph: DataFrame, seeds: DataFrame) -> DataFrame:
        """Propagate seed labels over distinct (pattern, value) edges and return all labels (value, kind, confidence)."""
        seed_labels = seeds.groupBy("value").agg(
            F.min("kind").alias("kind"),
            F.lit(MAX_CONFIDENCE).cast("long").alias("confidence"),
        )
        labels = checkpoint(seed_labels)
        for _ in itertools.islice(itertools.count(), self.max_steps):
            edges = checkpoint(
                salted_lookup_join(graph, labels, ["value"], ["pattern"])
            )
            unlabelled = edges.filter(F.col("kind").isNull()).select("pattern", "value")
            candidates = salted_lookup_join(
                unlabelled, self.trusted_patterns(edges), ["pattern"], ["value"]
            )
            best = F.max(F.struct("confidence", "kind")).alias("best")
            new_labels = (
                candidates.filter(_is_plausible(F.col("kind"), F.col("value")))
                .groupBy("value")
                .agg(best)
            )
            new_labels = checkpoint(
                new_labels.select("value", "best.kind", "best.confidence")
            )
            if new_labels.count() == 0:
                break
            labels = labels.unionByName(new_labels)
        return labels

    def trusted_patterns(self, edges: DataFrame) -> DataFrame:
        """Return the trusted patterns (pattern, kind, confidence), given edges joined with their instance's label."""
        votes = edges.groupBy("pattern", "kind").agg(
            F.count("*").alias("support"), F.sum("confidence").alias("weight")
        )
        top_vote = F.max(
            F.when(F.col("kind").isNotNull(), F.struct("weight", "kind", "support"))
        ).alias("leading")
        patterns = votes.groupBy("pattern").agg(
            top_vote, F.sum("support").alias("n_instances")
        )
        confidence = F.floor(F.col("leading.weight") / (F.col("n_instances") + 1))
        is_trusted = (F.col("leading.support") >= self.min_support) & (
            confidence >= self.min_confidence * MAX_CONFIDENCE
        )
        return patterns.filter(is_trusted).select(
            "pattern", "leading.kind", confidence.alias("confidence")
        )


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id``, validated ``sure_spans`` and all ``spans`` (kind, start, end) for each row of ``docs``.

    Span offsets are in code points with an exclusive end, and spans are sorted by kind and start. A learned span never
    overlaps a validated one. ``seeds`` (kind, value) adds known identifiers of any format and length, including new kinds.

    A null or empty text has no spans, and long texts are scanned in full. Confidence ties go to the kind whose name
    sorts last. Duplicate rows and null ids are preserved, other columns are ignored regardless of name, and
    empty input produces no rows.
    """
    text = F.col("text")
    doc_key = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    texts = docs.select(doc_key.alias("identity"), text_or_empty().alias("text"))
    instances = _find_mentions(text, F.lit(bootstrap.identifier))
    if seeds is not None:
        seeds = checkpoint(seeds.select("kind", "value").dropna().distinct())
        texts = texts.join(
            broadcast_if_small(checkpoint(_find_candidate_seeds(texts, seeds))),
            "identity",
            "left",
        )
        instances = F.concat(instances, _find_mentions(text, F.col("suspected")))
    # Skip texts without a digit or an @, since no recogniser can match them.
    validated_matches = bind_once(
        F.when(text.rlike("[0-9@]"), text).otherwise(""), _find_validated_spans
    )
    scanned = checkpoint(
        texts.select(
            "identity", validated_matches.alias("sure"), instances.alias("mentions")
        )
    )

    validated, mentions = (
        scanned.select("identity", F.inline(name)) for name in ("sure", "mentions")
    )
    graph = checkpoint(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    all_seeds = validated.select("kind", "value")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds)
    labels = bootstrap.discover(graph, all_seeds)

    unvalidated = mentions.drop("patterns").join(
        validated, ["identity", "start", "end"], "left_anti"
    )
    labelled = salted_lookup_join(unvalidated, labels, ["value"], ["identity"]).filter(
        F.col("kind").isNotNull()
    )
    learned = labelled.groupBy("identity").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("learned")
    )
    validated_spans = F.transform(
        "sure", lambda match: match.dropFields("value")
    ).alias("sure_spans")
    doc_spans = scanned.select("identity", validated_spans).join(
        learned, "identity", "left"
    )
    learned_spans = _filter_non_overlapping(
        F.coalesce("learned", F.array().cast(_SPANS_SCHEMA)), F.col("sure_spans")
    )
    return doc_spans.select(
        "identity.doc_id",
        "sure_spans",
        _sort_spans(F.concat("sure_spans", learned_spans)).alias("spans"),
    )


def mask(text: Column, spans: Column, fill: str = "*") -> Column:
    """Replace every character of ``text`` that lies inside a span with the character ``fill``.

    Spans may overlap and be unsorted, and the text is copied only once regardless of their number. Returns
    null if ``text`` or ``spans`` is null, so an unscanned text cannot be mistaken for one without PII.
    """

    def apply_mask(chars: Column, starts: Column, ends: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(ends, i - 1))
            gap = F.array_join(
                F.slice(chars, prev_end + 1, F.greatest(start - prev_end, F.lit(0))), ""
            )
            return F.concat(
                gap,
                F.repeat(
                    F.lit(fill),
                    F.zeroifnull(F.get(ends, i) - F.greatest(start, prev_end)),
                ),
            )

        return F.array_join(
            F.transform(F.array_append(starts, F.size(chars)), build_segment), ""
        )

    mask_inputs = _sorted_bounds(spans).withField("chars", F.split(text, ""))
    masked = bind_once(
        mask_inputs, lambda inputs: apply_mask(inputs.chars, inputs.starts, inputs.ends)
    )
    return F.when(text.isNull() | (F.size(spans) == 0), text).otherwise(masked)


def _find_validated_spans(text: Column) -> Column:
    def find_spans(pii_type: PiiType) -> Column:
        valid_matches = F.filter(
            _find_matches(text, F.lit(pii_type.pattern)),
            lambda match: pii_type.valid(match.value),
        )
        kind = F.lit(pii_type.name).alias("kind")
        return F.transform(
            valid_matches,
            lambda match: F.struct(
                kind, *(match[f].alias(f) for f in ("start", "end", "value"))
            ),
        )

    return F.concat(*map(find_spans, PII_TYPES))


def _find_candidate_seeds(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Build a regex per document that matches the seeds whose rarest token it contains, longest seed first."""

    def explode_tokens(column: str) -> Column:
        return F.explode(
            F.array_distinct(F.regexp_extract_all(column, F.lit(_TOKEN_PATTERN), 0))
        ).alias("token")

    seed_tokens = seeds.select("value", explode_tokens("value"))
    token_counts = salted_lookup_join(
        seed_tokens, seed_tokens.groupBy("token").count(), ["token"], ["value"]
    )
    rarest_token = F.min_by(
        "token", F.struct("count", -F.length("token"), "token")
    ).alias("token")
    seed_index = checkpoint(token_counts.groupBy("value").agg(rarest_token))
    candidates = lookup_join(
        texts.select("identity", explode_tokens("text")),
        seed_index,
        ["token"],
        ["identity"],
    ).dropna(subset="value")
    escaped = F.regexp_replace("value", r"\p{Punct}", r"\\$0").alias("literal")
    alternation = F.array_join(
        F.sort_array(F.collect_set(F.struct(-F.length("value"), escaped))).literal, "|"
    )
    regex = F.concat(
        F.lit(f"{_WORD_BOUNDARY_PATTERN}(?:"),
        alternation,
        F.lit(f"){_WORD_BOUNDARY_PATTERN}"),
    )
    return candidates.groupBy("identity").agg(regex.alias("suspected"))


def _find_mentions(text: Column, pattern: Column) -> Column:
    def with_patterns(match: Column) -> Column:
        def extract_words(context: Column) -> Column:
            return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

        def build_patterns(context_words: Column) -> Column:
            last, second_last = (
                F.try_element_at(context_words[0], F.lit(i)) for i in (-1, -2)
            )
            first, second = (F.get(context_words[1], i) for i in (0, 1))
            return F.array(
                F.concat(last, F.lit(" _")),
                F.concat(second_last, F.lit(" "), last, F.lit(" _")),
                F.concat(last, F.lit(" _ "), first),
                F.concat(F.lit("_ "), first, F.lit(" "), second),
            )

        patterns = bind_once(
            F.array(extract_words(match.before), extract_words(match.after)),
            build_patterns,
        )
        return match.dropFields("before", "after").withField(
            "patterns", F.filter(patterns, lambda p: p.isNotNull())
        )

    return F.transform(_find_matches(text, pattern), with_patterns)


def _find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches, each with its offsets and surrounding context."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(_prefix_sums(segment_lengths), build_match)

    def matches_or_empty(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return bind_once(F.regexp_extract_all(text, pattern, 0), matches_or_empty)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return bind_once(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(arr)))), arr, scan_step
        ),
    )


def _is_plausible(kind: Column, value: Column) -> Column:
    checks = (
        F.when(kind == pii_type.name, pii_type.plausible(value))
        for pii_type in PII_TYPES
    )
    return F.coalesce(*checks, kind.isNotNull())


def _filter_non_overlapping(spans: Column, existing_spans: Column) -> Column:
    """Keep the spans that overlap none of ``existing_spans``.

    A span has no overlap if every existing span that starts before its end also ends at or before its start.
    """

    def drop_overlaps(bounds: Column) -> Column:
        return F.filter(
            spans,
            lambda span: _count_less_than(bounds.starts, span.end)
            == _count_less_than(bounds.ends, span.start + 1),
        )

    return bind_once(_sorted_bounds(existing_spans), drop_overlaps)


def _sorted_bounds(spans: Column) -> Column:
    """Return ``starts`` and ``ends``, sorted independently. Zipped together, they cover the same characters as ``spans``."""
    return F.struct(
        F.sort_array(spans.start).alias("starts"), F.sort_array(spans.end).alias("ends")
    )


def _count_less_than(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than ``limit``, using binary search."""

    def search_step(position: Column, power: Column) -> Column:
        next_position = position + F.pow(2, power).cast("int")
        return F.when(
            F.try_element_at(sorted_values, next_position) < limit, next_position
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(sorted_values) + 1)), F.lit(0)),
        F.lit(0),
        search_step,
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by kind, then by start. Built-in kinds come first, in ``PII_TYPES`` order."""
    names = F.array(*(F.lit(pii_type.name) for pii_type in reversed(PII_TYPES)))
    keyed = F.transform(
        spans,
        lambda span: F.struct(-F.array_position(names, span.kind), span.alias("span")),
    )
    return F.sort_array(keyed).span

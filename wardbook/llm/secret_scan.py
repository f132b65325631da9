"""Detects and masks credentials, using regex patterns for known formats and entropy for the rest.

Everything is a column expression over a single text, so nothing is shuffled and no data leaves the JVM.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wardbook.functions.columns import bind, evaluate_once
from wardbook.llm.texts import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The secret is the last capture group, or the whole match for group 0, if long enough."""

    kind: str
    pattern: str
    group: int
    least_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: a run of ``alphabet`` is a secret if any ``window`` of it reaches ``least_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    least_bits: float


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_PATTERN, 2, 6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)
# Each threshold is the highest multiple of 0.05 bits reached by 99.9% of random windows drawn from the
# encoding's 16, 32, 36 or 64 characters. Longer keys have more windows and so fewer false negatives.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.7),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.1),
    CharacterClass("entropy_lower36", string.ascii_lowercase + string.digits, 20, 3.2),
    CharacterClass("entropy_upper36", string.ascii_uppercase + string.digits, 20, 3.2),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.45
    ),
)
# Known false positives: strings that look random but are not secrets.
ALLOWLIST_PATTERNS = (
    r"^\d+$",  # numbers
    r"^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|xxxxxx",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^(?:[A-Z]?[a-z]{2,}+|\d{1,4}+(?![A-Za-z0-9])|[/_+-])++$",  # words, identifiers, paths
    r"^[A-Z_/-]+$",  # uppercase words
)
MASK = "[REDACTED]"
# Sums of c * log2(c) use fixed-point integers at this scale, so rounding error doesn't accumulate along a string.
_FIXED_POINT_SCALE = 2**40


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, each with ``kind``, ``start`` and exclusive ``end`` in 0-based code points.

    Spans are sorted by start, then by the order of ``SECRET_PATTERNS`` and ``classes``. Spans of different
    kinds may overlap, but a span matched by several character classes is reported once, under the first.
    ``allowlist`` suppresses only entropy matches, never known patterns. A null or empty text has no secrets.
    An assignment's span covers its value, or starts at its keyword if ``whole_matches`` is set.
    """
    secrets = _detect_secrets(text_or_empty(), classes, allowlist, whole_matches)
    return docs.select("doc_id", evaluate_once(secrets).alias("secrets"))


def mask_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return all documents with each secret, or group of overlapping secrets, replaced by ``MASK``.

    ``n_chars``, if present, is recomputed for masked texts. All other texts, including nulls, are unchanged.
    """
    text = text_or_empty()
    masked = bind(
        _detect_secrets(text, classes, allowlist),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)),
    )
    masked_row = col("row").withField("text", col("masked"))
    if dtype := dict(docs.dtypes).get("n_chars"):
        masked_row = masked_row.withField("n_chars", F.length("masked").cast(dtype))
    rows = docs.select(struct("*").alias("row"), evaluate_once(masked).alias("masked"))
    return rows.select(
        inline(array(when(isnull("masked"), col("row")).otherwise(masked_row)))
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    The string must be at least one window long. The entropy of w characters with counts c is
    log2(w) - sum(c * log2(c)) / w. Each step increments one count and decrements another, so
    only two terms of the sum need updating.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count) * _FIXED_POINT_SCALE) if count else 0
        for count in range(window + 1)
    ]
    deltas = array(
        *[
            lit(next_term - term).cast("long")
            for term, next_term in zip(terms, terms[1:])
        ]
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, index: Column) -> Column:
            leaving = coalesce(get(codes, index - window), lit(-1))
            return struct(
                code.alias("entering"),
                leaving.alias("leaving"),
                (index >= window - 1).alias("full"),
            )

        return transform(codes, build_step)

    def slide(state: Column, step: Column) -> Column:
        def update_count(count: Column, code: Column) -> Column:
            return (
                when(code == step.entering, count + 1)
                .when(code == step.leaving, count - 1)
                .otherwise(count)
            )

        decrement = when(
            step.leaving >= 0, deltas[state.counts[step.leaving] - 1]
        ).otherwise(0)
        total = state.total + deltas[state.counts[step.entering]] - decrement
        min_total = when(step.full, least(state.lowest, total)).otherwise(state.lowest)
        next_state = build_state(
            transform(state.counts, update_count), total, min_total
        )
        return when(step.entering == step.leaving, state).otherwise(next_state)

    codes = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    initial = build_state(
        array_repeat(lit(0), len(char_class.alphabet)),
        lit(0).cast("long"),
        lit(terms[-1]),
    )
    return math.log2(window) - aggregate(
        bind(codes, build_steps), initial, slide
    ).lowest / (window * _FIXED_POINT_SCALE)


def _detect_secrets(
    text: Column,
    classes: Sequence[CharacterClass],
    allowlist: Sequence[str],
    whole_matches: bool = False,
) -> Column:
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"

    def build_pattern_detector(
        rule: SecretPattern,
    ) -> tuple[str, Callable[[Column], Column]]:
        def secret_length(match: Column) -> Column:
            length = F.length(regexp_extract(match, rule.pattern, rule.group))
            return when(
                length >= rule.least_length,
                F.length(match) if whole_matches else length,
            )

        return rule.pattern, secret_length

    def build_entropy_detector(
        char_class: CharacterClass,
    ) -> tuple[str, Callable[[Column], Column]]:
        def secret_length(match: Column) -> Column:
            is_secret = ~match.rlike(allowlist_regex) & (
                peak_entropy(match, char_class) >= char_class.least_bits
            )
            return when(is_secret, F.length(match))

        alphabet = "".join(f"\\x{{{ord(char):x}}}" for char in char_class.alphabet)
        return f"[{alphabet}]{{{char_class.window},}}", secret_length

    detectors = [
        *map(build_pattern_detector, SECRET_PATTERNS),
        *map(build_entropy_detector, classes),
    ]
    spans_by_rule = [
        _find_spans(text, order, *detector) for order, detector in enumerate(detectors)
    ]
    spans = _deduplicate_spans(concat(*spans_by_rule))
    kinds = array(*[lit(rule.kind) for rule in (*SECRET_PATTERNS, *classes)])
    return transform(
        sort_array(spans),
        lambda span: struct(
            kinds[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_spans(
    text: Column, order: int, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Locate the secret at the end of each ``pattern`` match. ``secret_length`` returns null if a match has none.

    Spark doesn't expose match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            lambda a, b: a + b,
        )

        def build_span(match: Column, end: Column) -> Column:
            return struct(
                (end - secret_length(match)).alias("start"),
                lit(order).alias("order"),
                end.alias("end"),
            )

        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: span.start.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _deduplicate_spans(spans: Column) -> Column:
    """Drop spans already matched by an earlier character class. Sorting makes duplicates adjacent."""

    def keep_first(entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            prev = get(entries, index - 1).span
            is_duplicate = (
                (prev.start == entry.span.start)
                & (prev.end == entry.end)
                & (prev.order >= len(SECRET_PATTERNS))
            )
            return (index == 0) | ~is_duplicate

        return F.filter(entries, is_first).span

    keyed_by_end = transform(
        spans, lambda span: struct(span.end.alias("end"), span.alias("span"))
    )
    return bind(sort_array(keyed_by_end), keep_first)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of counts in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - offset), lit(0))
            ),
        )

    return bind(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` with masks. Fixed-width UTF-32 allows slicing without scanning from the start."""

    def join_segments(max_ends: Column, encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return when(
                end > start,
                _decode_utf32(substring(encoded, 4 * start + 1, 4 * (end - start))),
            )

        def slice_before(span: Column, index: Column) -> Column:
            prefix = coalesce(slice_text(lit(0), span.start), lit(""))
            return when(index == 0, prefix).otherwise(
                slice_text(max_ends[index - 1], span.start)
            )

        suffix = coalesce(slice_text(array_max(max_ends), F.length(text)), lit(""))
        return concat_ws(MASK, transform(spans, slice_before), suffix)

    return zip_with(
        array(_prefix_scan(spans.end, greatest)),
        array(encode(text, "UTF-32")),
        join_segments,
    )[0]


def _decode_utf32(encoded: Column) -> Column:
    """Decode UTF-32. The decoder strips a leading byte order mark, so prepend one to preserve any in the text."""
    return decode(concat(lit("\ufeff".encode("utf-32-be")), encoded), "UTF-32")

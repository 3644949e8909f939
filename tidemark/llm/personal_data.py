"""Detect and mask personal data (PII) using only column expressions, without a shuffle.

A regular expression finds candidate spans, a validator confirms them, and context words raise or
lower their scores. Patterns are written to avoid backtracking and recursion, and offsets come from
a doubling prefix scan, so the cost is near-linear in text length even with many thousands of spans.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    flatten,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 32
SUPPORT, DOUBT = 0.3, 0.2

_SPANS_SCHEMA = (
    "array<struct<start:int,precedence:int,end:int,kind:string,score:double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``clue`` is a cheap prefilter pattern that every match contains. ``supporting`` and ``doubting``
    are regex alternations of context words that raise and lower the score. A ``fallback`` span is
    dropped if it is contained in another span.
    """

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "dummy|sample"
    fallback: bool = False


def passes_luhn(number: Column) -> Column:
    """Check that a string has 12 to 19 digits ending in a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return _let(_extract_digits(number), is_valid)


def passes_mod_97(iban: Column) -> Column:
    """Check that an uppercase IBAN has a valid length and check digits under ISO 13616."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        with_digit = remainder * 10 + F.ascii(char) - ord("0")
        with_letter = remainder * 100 + F.ascii(char) - ord("A") + 10
        return when(char <= "9", with_digit).otherwise(with_letter) % 97

    def is_valid(normalized: Column) -> Column:
        rotated = concat(substring(normalized, 5, 30), substring(normalized, 1, 4))
        remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
        return length(normalized).between(15, 34) & (remainder == 1)

    return _let(translate(iban, " ", ""), is_valid)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


_CARD_WORDS = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_PHONE_WORDS = "call|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_REFERENCE_NUMBER_WORDS = "invoice|isbn|order|serial|tracking"

# These formats are distinctive, so context never lowers their scores below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        is_valid=lambda _: lit(True),
        score=0.9,
        supporting="contact|correo|courriel|email|mail|mailto",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clue=r"\.[0-9]",
        is_valid=lambda ip: ~ip.rlike(
            "[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"
        ),
        score=0.7,
        supporting="address|client|host|ip|server",
        doubting="build|release|section|version",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clue="[0-9]",
        is_valid=passes_luhn,
        score=0.7,
        supporting=_CARD_WORDS,
        doubting=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        is_valid=lambda phone: length(_extract_digits(phone)).between(9, 15),
        score=0.7,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_NUMBER_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2}"
        r"(?:(?: (?=[A-Z]{0,3}[0-9]))?[A-Z0-9]){3,22}(?!\w)",
        clue="[0-9](?<=[A-Z]{2}.)",
        is_valid=passes_mod_97,
        score=0.8,
        supporting="account|bank|compte|cuenta|iban|konto",
    ),
    # A card number in a standard format next to other digits, such as its expiry or another card.
    Recognizer(
        kind="adjoined_card",
        pattern=r"[0-9](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?!\w)",
        clue="[0-9]{4}",
        is_valid=passes_luhn,
        score=0.6,
        supporting=_CARD_WORDS,
        doubting=_REFERENCE_NUMBER_WORDS,
        fallback=True,
    ),
    Recognizer(
        kind="national_phone",
        pattern=r"(?<!\w)(?:\+1 )?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!\w)",
        clue="[.-][0-9]{4}",
        is_valid=lambda _: lit(True),
        score=0.5,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_NUMBER_WORDS,
        fallback=True,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="-[0-9]{2}-",
        is_valid=lambda number: ~number.rlike("^(000|666|9)|-00-|0000$"),
        score=0.4,
        supporting="social security|ssn|taxpayer",
        doubting=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        kind="secret",
        pattern=r"(?<![\w-])[\w-]{20,}+",
        clue=r"[0-9][A-Za-z]",
        is_valid=lambda key: key.rlike("[0-9][A-Za-z]"),
        score=0.3,
        supporting="apikey|bearer|key|passwd|password|secret|token",
        doubting="checksum|commit|hash|public",
        fallback=True,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``(start, end, kind, score)`` of every match in ``text``.

    Offsets are zero-based code points with an exclusive end. Each recognizer takes its leftmost
    non-overlapping matches, and substrings of a match that fails validation are not retried. Spans
    of different kinds may overlap. Spans are sorted by start, then by recognizer order. A null or
    empty text has none. Each row is scanned independently. An existing ``spans`` column is replaced.
    """
    spans = _detect_spans(make_valid_utf8("text"), recognizers, min_score)
    return documents.withColumn(
        "spans", transform(spans, lambda s: s.dropFields("precedence"))
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first. No rows are dropped,
    and a text that is null or has no matches is left unchanged.
    """
    text = make_valid_utf8("text")
    masked = _let(
        _detect_spans(text, recognizers, min_score),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)),
    )
    return documents.withColumn("text", coalesce(masked, "text"))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    fallback_indices = [
        index for index, recognizer in enumerate(recognizers) if recognizer.fallback
    ]

    def find_valid_spans(text: Column) -> Column:
        spans_by_kind = array(
            *[_candidate_spans(text, r, index) for index, r in enumerate(recognizers)]
        )
        spans = flatten(array_compact(spans_by_kind))
        return sort_array(F.filter(spans, lambda span: span["score"] >= min_score))

    def drop_covered_fallbacks(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return ~span["precedence"].isin(fallback_indices) | (
                    span["end"] > _get_or_zero(max_ends, i - 1)
                )

            return F.filter(spans, should_keep)

        return when(
            size(spans) > 0, _let(_prefix_scan(spans["end"], greatest), filter_spans)
        )

    return coalesce(
        _let(_let(text, find_valid_spans), drop_covered_fallbacks),
        array().cast(_SPANS_SCHEMA),
    )


def _candidate_spans(text: Column, recognizer: Recognizer, precedence: int) -> Column:
    """Return one recognizer's spans, with a null score for invalid ones, or null if none is valid."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score(recognizer, before=gaps[i], after=gaps[i + 1])
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(precedence).alias("precedence"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.is_valid(matches[i]), score).alias("score"),
            )

        end_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(_prefix_scan(end_deltas, add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(exists(matches, recognizer.is_valid), spans)

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.rlike(recognizer.clue), _let(matches, locate_matches))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws("\n", right(before, context_chars), left(after, context_chars))

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = SUPPORT * contains_any(recognizer.supporting) - DOUBT * contains_any(
        recognizer.doubting
    )
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not consume one that is part of the text.
            chars = substring(utf32, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(BOM_UTF32_BE), chars), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            start = span["start"]
            prev_end = _get_or_zero(max_ends, i - 1)
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), placeholder)
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = _prefix_scan(spans["end"], greatest)
    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(max_ends, lambda ends: build_masked_text(utf32, ends)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _get_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index), lit(0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda number, i: combine(number, _get_or_zero(acc, i - stride))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(exponents, values, scan_step)

    return _let(values, scan)

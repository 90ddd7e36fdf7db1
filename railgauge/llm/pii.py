"""Detect and redact PII using only Spark expressions, without a shuffle.

A regular expression finds candidate spans, a validator (Luhn, mod-97, value ranges) checks them, and context
words raise or lower their score. The patterns use possessive quantifiers and match only from the start of a
character run, so matching takes linear time and constant stack space on any input.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from railgauge.llm.expressions import bind_once, running
from railgauge.llm.texts import text_or_empty, with_struct_fields

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25

# Context words suggesting that a number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "release",
    "sample",
    "serial",
    "sku",
    "version",
)

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_SPANS_TYPE = "array<struct<start:int,place:int,end:int,kind:string,score:double>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(_extract_digits(value)).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of ten."""

    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check an IBAN's ISO 7064 checksum: with its first four characters moved to the end, it equals 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths prevent a trailing word such as BIC from matching as the last group."""
    country_patterns = (
        f"(?<=(?:{'|'.join(codes.split())})..)(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in IBAN_LENGTHS.items()
    )
    fallback_pattern = "[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?"
    return rf"[A-Z]{{2}}[0-9]{{2}}(?<!\w{{5}})(?:{'|'.join(country_patterns)}|{fallback_pattern})(?!\w)"


def _is_card_number(value: Column) -> Column:
    return _has_digit_count_between(value, 14, 19) & passes_luhn(value)


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit("::"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & (n_groups < 8)
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Matches of a ``base`` kind are reported regardless of their score."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None
    base: bool = False
    # A substring of every match, used as a cheap prefilter before running the regex.
    marker: str = ""


_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)
_IP_CONTEXT_WORDS = (
    "address",
    "client",
    "host",
    "ip",
    "ipv4",
    "ipv6",
    "login",
    "server",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("contact", "correo", "courriel", "email", "mail", "mailto"),
        base=True,
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _IP_CONTEXT_WORDS,
        _is_ipv4,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        (
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        _is_card_number,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        _PHONE_CONTEXT_WORDS,
        lambda value: _has_digit_count_between(value, 10, 15),
        base=True,
        marker="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"[0-9]{3}(?<![\w-]{4})-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        _is_social_security_number,
        marker="-",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        _is_ipv6,
        marker=":",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?<![0-9)] .)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+(?![\w-])",
        0.25,
        _PHONE_CONTEXT_WORDS,
        lambda value: _has_digit_count_between(value, 7, 12),
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def _keyword_indicator(text: Column, keywords: Sequence[str]) -> Column:
    return (
        text.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b").cast("int")
        if keywords
        else lit(0)
    )


def _find_spans(
    text: Column, recognizer: Recognizer, recognizer_index: int, min_score: float
) -> Column:
    """Return one recognizer's validated spans. Offsets are cumulative lengths of the matches and the gaps between."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[index], lit(CONTEXT_CHARS)),
                gaps[index + 1].substr(1, CONTEXT_CHARS),
            )
            boosted_score = least(
                recognizer.score
                + CONTEXT_BONUS * _keyword_indicator(context, recognizer.context),
                lit(1.0),
            )
            score = F.round(
                greatest(
                    boosted_score
                    - NEGATIVE_CONTEXT_PENALTY
                    * _keyword_indicator(context, NEGATIVE_CONTEXT_WORDS),
                    lit(0.0),
                ),
                2,
            )
            span = struct(
                end - length(matches[index]),
                lit(recognizer_index),
                end,
                lit(recognizer.kind),
                score,
            )
            return (
                when(recognizer.confirm(matches[index]), span)
                if recognizer.confirm
                else span
            )

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        spans = transform(running(segment_lengths, operator.add), build_span).cast(
            _SPANS_TYPE
        )
        return F.filter(
            spans, lambda span: span.score >= (0 if recognizer.base else min_score)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind_once(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(
        when(
            text.contains(recognizer.marker),
            bind_once(candidates, build_spans_if_matched),
        ),
        array().cast(_SPANS_TYPE),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column with the kind, start, end and score of each span detected in the full ``text``.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then by recognizer order.
    Spans of the same kind are leftmost matches and never overlap; a match that fails validation is dropped without
    a retry. Null and empty texts have no spans. All rows and other columns are preserved; an existing ``pii``
    column is overwritten.
    """
    text = text_or_empty()
    spans_by_kind = (
        _find_spans(text, recognizer, index, min_score)
        for index, recognizer in enumerate(recognizers)
    )
    spans = transform(
        sort_array(concat(*spans_by_kind)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        ),
    )
    return with_struct_fields(docs, struct(spans.alias("pii")), ["pii"])


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``<KIND>`` placeholder. ``spans`` must be sorted by start.

    Overlapping spans are merged into one placeholder, labeled with the kind of the first.
    """

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be sliced without scanning the text from the start.
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = lit("\ufeff".encode("utf-32-be"))
            return decode(
                concat(
                    byte_order_mark,
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    running_max_ends = running(transform(spans, lambda span: span.end), greatest)
    redacted = bind_once(
        encode(text, "UTF-32"),
        lambda utf32_bytes: bind_once(
            running_max_ends,
            lambda max_ends: build_redacted_text(utf32_bytes, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run :func:`find_pii` and redact the detected spans in ``text``. Nulls and texts without PII are unchanged."""
    return find_pii(docs, recognizers, min_score).withColumn(
        "text", redact_spans(col("text"), col("pii"))
    )

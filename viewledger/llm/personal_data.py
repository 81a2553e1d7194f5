"""Detect personal data (PII) in text using built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby keywords adjust their scores.
Quantifiers are possessive and match only from the start of a run, so long runs take linear time and no extra stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import let

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, score double, base boolean>>"
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    `score` is the confidence in a valid match before considering context. Nearby keywords raise it if they match
    `supporting` and lower it if they match `contrary`. If `base` is set, valid matches are reported at any score.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)
    supporting: str = ""
    contrary: str = ""
    base: bool = False


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_fn(digit, index)` over all digits, where index 0 is the rightmost digit."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: term_fn(F.ascii(digit) - ord("0"), index),
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def _make_luhn_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & (
            _digit_sum(digits, compute_luhn_term) % 10 == 0
        )

    return lambda match: let(_extract_digits(match), is_valid)


def _is_iban(match: Column) -> Column:
    """Check ISO 7064 mod 97-10: move the first four characters to the end, map A-Z to 10-35, and expect remainder 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        return F.length(iban).between(15, 34) & (
            F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
        )

    return let(F.replace(match, F.lit(" ")), is_valid)


def _is_routing_number(match: Column) -> Column:
    return (
        _digit_sum(match, lambda digit, index: digit * F.lit([1, 7, 3])[index % 3]) % 10
        == 0
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


_CARD_WORDS = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_PHONE_WORDS = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_NON_PII_KEYWORDS = "invoice|isbn|order|serial|sku|tracking"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        supporting="contact|email|mail|write",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _is_ip_address,
        supporting="address|client|host|ip|server",
        contrary="release|section|version",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _make_luhn_validator(16, 19),
        _CARD_WORDS,
        _NON_PII_KEYWORDS,
        base=True,
    ),
    Recognizer(
        "card",
        r"[3-6](?<!\w.|[0-9][ -].)(?:[ -]?[0-9])++",
        0.3,
        _make_luhn_validator(13, 15),
        _CARD_WORDS,
        _NON_PII_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _is_phone_number,
        _PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        supporting=_PHONE_WORDS,
        contrary=_NON_PII_KEYWORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.7,
        _is_iban,
        supporting="account|bank|compte|cuenta|iban|konto",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w+].)[0-9]{8}\b",
        0.3,
        _is_routing_number,
        "aba|bank|routing",
        _NON_PII_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w+-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        _is_issued_ssn,
        supporting="social security|ssn|taxpayer",
        contrary=_NON_PII_KEYWORDS,
    ),
    Recognizer(
        "secret", r"A(?<!\w.)[KS]IA[A-Z0-9]{16}\b", 0.7, supporting="access|key"
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:] ?["']?)(?=[A-Za-z_+/-]*+[0-9])[\w+-][\w+/-]{7,}+""",
        0.3,
        supporting="api_?key|passwd|password|secret|token",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace a `spans` column listing the detected personal data. Null or empty text has no spans.

    Each span has `kind`, `start` and `end` (zero-based code point offsets, end exclusive), `score` and `base`. Spans
    are sorted by kind, in recognizer order, and then by start. Spans from different recognizers may overlap.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = dict.fromkeys(recognizer.kind for recognizer in recognizers)
    spans_by_kind = (
        F.concat(*(_find_spans(text, r) for r in recognizers if r.kind == kind))
        for kind in kinds
    )
    spans = F.concat(*map(F.sort_array, spans_by_kind))
    return docs.withColumn(
        "spans",
        F.filter(spans, lambda span: span["base"] | (span["score"] >= min_score)),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of `spans` in `text` with a placeholder for its kind, e.g. `<email>`, merging overlapping spans."""

    def build_redacted_text(spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            return F.when(
                span["start"] >= prev_end,
                F.format_string(
                    "%s<%s>", slice_text(prev_end, span["start"]), span["kind"]
                ),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    def redact_spans(spans: Column) -> Column:
        max_ends = _prefix_scan(spans["end"], F.greatest)
        return let(
            F.split("text", ""),
            lambda chars: let(
                max_ends, lambda ends: build_redacted_text(spans, chars, ends)
            ),
        )

    sorted_spans = F.sort_array(
        F.transform(
            "spans", lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )
    return docs.withColumn(
        "text",
        F.when(F.size("spans") > 0, let(sorted_spans, redact_spans)).otherwise(
            F.col("text")
        ),
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the spans of valid matches. Spark gives no match offsets, so they are derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            fields = F.struct(
                F.lit(recognizer.kind),
                end - F.length(match),
                end,
                _context_score(recognizer, gaps[index], gaps[index + 1]),
                F.lit(recognizer.base),
            )
            return F.when(recognizer.is_valid(match), fields)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        ends = _prefix_scan(segment_lengths, lambda left, right: left + right)
        return F.array_compact(F.transform(ends, build_span)).cast(_SPANS_SCHEMA)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _context_score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    score = F.lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, CONTEXT_WEIGHT),
        (recognizer.contrary, -CONTEXT_WEIGHT),
    ):
        if keywords:
            score += F.when(
                context.rlike(rf"(?iu)(?<!\pL)(?:{keywords})(?!\pL)"), adjustment
            ).otherwise(0.0)
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 6)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-negative values by doubling strides; appending one at a time would be quadratic."""

    def apply_stride(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, index: combine(
                total, F.zeroifnull(F.get(totals, index - stride))
            ),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            apply_stride,
        ),
    )

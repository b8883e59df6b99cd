"""Format-based detection of seed PII entities and candidate identifier tokens."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliovane.llm.spans import OFFSET_FIELDS, find_matches, let

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A token of letters, digits and internal separators that does not look like a natural-language word.
_IDENTIFIER_PATTERN = r"(?<![\p{L}\p{N}_@./+-])(?=[\p{L}./+-]*+[\p{N}_@]|[A-Z]{20})[\p{L}\p{N}_@]++(?:[./+-][\p{L}\p{N}_@]++)*+"
# Access keys with publicly documented prefixes.
_ACCESS_KEY_PATTERN = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|xox[abprs]-[\w-]{10,}|sk[-_][\w-]{20,})$"
# Credential name suffixes. A bare "secret:" or "token:" followed by a sentence is treated as prose.
_CREDENTIAL_NAME_PATTERN = r"(?i)(?=[apst])(?:pass(?:word|wd|phrase)|pwd|secret|token|(?:access|api|auth|private|secret)[_ -]?key)"
_NOT_PROSE_LOOKAHEAD = r"(?!(?<=\bsecret|\btoken): ++\p{L}++,? ++\p{L})"
_ASSIGNMENT_PREFIX_PATTERN = rf"""{_CREDENTIAL_NAME_PATTERN}{_NOT_PROSE_LOOKAHEAD}["']?[ \t]*+(?::=|=>|[=:](?![=:>]))[ \t]*+"""
# Matches up to the closing quote, or up to whitespace if there is none.
_ASSIGNED_VALUE_PATTERN = (
    r"""(?:"(?:[^"\\\n]++|\\.)++(?=")|'(?:[^'\\\n]++|\\.)++(?=')|["']?[^\s"']\S*+)"""
)
# Twelve or more consecutive alphanumeric characters, including at least one letter and one digit.
_RANDOM_ALNUM_PATTERN = (
    r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12}"
)


class PiiKind(NamedTuple):
    """A kind of PII, defined by a prefilter substring present in every match (``clue``), a regex and a validator."""

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        return F.when(
            F.length(digits).between(12, 19),
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0,
        )

    return let(_extract_digits(value), passes_luhn)


# Possessive quantifiers and lookbehinds don't affect matches; they keep long runs linear-time and avoid stack overflow.
BASE_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiKind(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda v: v.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    PiiKind("card", "", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    PiiKind(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
PII_KINDS = (*(kind.name for kind in BASE_KINDS), "secret", "identifier")


def span(match: Column, kind: Column, *extra_fields: str) -> Column:
    """Build a struct of a match's offsets and ``extra_fields`` that sorts by start, then in ``PII_KINDS`` order."""
    kind_order = F.array_position(F.array(*map(F.lit, PII_KINDS)), kind)
    start, *other_fields = (
        match[field].alias(field) for field in (*OFFSET_FIELDS, *extra_fields)
    )
    return F.struct(start, kind_order.alias("order"), *other_fields, kind.alias("kind"))


def find_base_spans(text: Column) -> Column:
    """Return the sorted spans matching ``BASE_KINDS``, each with its value and surrounding context.

    Each kind is matched independently, and matches that fail validation are not retried.
    """

    def find_kind_spans(kind: PiiKind) -> Column:
        valid_matches = F.filter(
            find_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        spans = F.transform(
            valid_matches,
            lambda match: span(match, F.lit(kind.name), "value", "before", "after"),
        )
        return F.when(text.contains(kind.clue), spans).otherwise(F.array())

    return F.sort_array(F.concat(*map(find_kind_spans, BASE_KINDS)))


def candidates(text: Column, min_chars: int) -> Column:
    """Find candidate identifiers: tokens of at least ``min_chars`` that contain a digit, underscore or at sign."""
    return F.filter(
        find_matches(text, _IDENTIFIER_PATTERN),
        lambda match: F.length(match["value"]) >= min_chars,
    )


def find_assigned_secrets(text: Column) -> Column:
    """Find the full values assigned to credential names such as DB_PASSWORD, regardless of length or characters."""

    def strip_prefix(assignment: Column, prefix: Column) -> Column:
        overrides = {
            "start": assignment["start"] + F.length(prefix),
            "byte_start": assignment["byte_start"] + F.octet_length(prefix),
            "value": F.substr(assignment["value"], F.length(prefix) + 1),
            "before": F.concat(assignment["before"], prefix),
        }
        fields = (*OFFSET_FIELDS, "value", "before", "after")
        return F.struct(
            *(overrides.get(field, assignment[field]).alias(field) for field in fields)
        )

    def extract_value(assignment: Column) -> Column:
        prefix = F.regexp_extract(
            assignment["value"], f"""^{_ASSIGNMENT_PREFIX_PATTERN}["']?""", 0
        )
        return let(prefix, lambda bound_prefix: strip_prefix(assignment, bound_prefix))

    values = F.transform(
        find_matches(text, _ASSIGNMENT_PREFIX_PATTERN + _ASSIGNED_VALUE_PATTERN),
        extract_value,
    )
    return F.when(text.contains("=") | text.contains(":"), values).otherwise(F.array())


def looks_random(value: Column) -> Column:
    """Check whether a value resembles no word, number or date, and so is unlikely to occur elsewhere by chance."""
    return value.rlike(_RANDOM_ALNUM_PATTERN)


def is_secret(value: Column) -> Column:
    """Check whether a candidate matches an access key format.

    Also flags card numbers that the base rule missed because it consumed adjacent digits, such as the expiry date.
    """
    is_card = F.coalesce(
        F.when(value.rlike("^[0-9-]+$"), _is_valid_card_number(value)), F.lit(False)
    )
    return value.rlike(_ACCESS_KEY_PATTERN) | is_card

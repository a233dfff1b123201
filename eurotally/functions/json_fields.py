"""Typed access to members of JSON record bodies.

Two readers are offered. :func:`read_objects` parses a body once with
``from_json`` into string members; it is the fast path for the high-volume
transaction records. :func:`parse_json` parses into Spark's VARIANT type,
which keeps each member's JSON type (string, number, boolean, null) for the
envelopes whose rules depend on it. Members are compared as text so that a
number and a numeric string are treated alike (``5`` and ``"5"``), while
``true``, objects and other text fail the numeric tests below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number with optional sign, fraction and exponent, blanks around.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
#: A whole number with optional sign and no blanks.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
#: A record key naming a client: an optional minus and digits only.
KEY_PATTERN = r"\A-?[0-9]+\z"
#: A decimal number without exponent whose fraction is not zero.
FRACTION_PATTERN = r"\A[+-]?[0-9]*\.[0-9]*[1-9][0-9]*\z"

#: Strict JSON reading: no single quotes, NaN or leading zeros; malformed text
#: gives NULL.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def _alone(text: Column) -> Column:
    """False when text closes a bracket of its own accord, as in ``{} ] [ {}``.

    Parsers stop at the end of the first value, so an object is read inside a
    pair of brackets, where further text is an error. Only text that closes those
    brackets itself could slip through; it fails inside braces.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(text.contains("]"), inside.isNotNull()).otherwise(F.lit(True))


def read_objects(text: Column, members: list[str]) -> Column:
    """Parse JSON text once into an array of structs, one per value, of ``members`` as text.

    Strings come back as their content and numbers as written, so ``5`` and
    ``"5"`` read alike; ``true`` and nested objects come back as JSON text and
    fail the numeric tests. A repeated member name keeps its last value.
    """
    fields = ", ".join(f"`{m}`: string" for m in members)
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", JSON_OPTIONS)


def sole_object(text: Column, found: Column) -> Column:
    """The one object that :func:`read_objects` found; NULL when ``text`` is not exactly one JSON object.

    ``found`` is used more than once, so it should be computed in a step before.
    """
    inner = F.trim(text, F.lit(" \t\r\n"))
    return F.when(inner.startswith("{") & inner.endswith("}") & (F.size(found) == 1) & _alone(text), F.get(found, F.lit(0)))


def parse_json(text: Column) -> Column:
    """Parse JSON text to VARIANT; text that is not exactly one JSON value gives NULL."""
    found = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    more = F.try_variant_get(found, "$[1]", "variant")
    return F.when(more.isNull() & _alone(text), F.try_variant_get(found, "$[0]", "variant"))


def is_number_text(text: Column) -> Column:
    """True when ``text`` spells a decimal number."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def number_value(text: Column) -> Column:
    """The double value of numeric text, NULL otherwise."""
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))


def integral_value(text: Column) -> Column:
    """The 64-bit value of numeric text whose value is whole, NULL otherwise.

    ``5``, ``"5"`` and ``5.0`` give 5; ``5.5``, out-of-range numbers and
    non-numeric text give NULL.
    """
    trimmed = F.trim(text)
    exact = trimmed.try_cast("decimal(38,18)")
    whole = exact.try_cast("bigint")
    # Nearly all such members are plain integers, which one pattern settles.
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint")).when(
        is_number_text(text) & ~trimmed.rlike(FRACTION_PATTERN) & (exact == whole.cast("decimal(38,18)")), whole)


def parse_integer(text: Column) -> Column:
    """Strict integer text (optional sign, digits, no blanks) to 64-bit, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal_number(text: Column) -> Column:
    """Decimal number text (sign, fraction, exponent, blanks around) to double, else NULL."""
    return number_value(text)

"""Strict JSON validity and canonical JSON text, computed inside the JVM.

Spark's JSON readers are lenient: ``from_json`` and ``try_parse_json`` both read
``{"a":1} junk`` as ``{"a":1}``.  A line counts as JSON here only when it is
exactly one value, as Python's ``json.loads`` decides: surrounding space, tab,
CR and LF allowed, ``NaN`` and ``Infinity`` accepted, nothing after the value.

The test wraps the text as ``[<text>,"<end marker>"]`` and reads it with
``from_json(..., 'array<string>')``: the wrapped text parses to exactly two
elements ending in the marker only when the original was a single value.  Each
element comes back as compact JSON text (strings unquoted), which gives the
canonical one-line form of the value at no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.text import strip_json_ws

# End marker appended inside the wrapping array; written with JSON escapes so
# that it cannot occur in ordinary text.
_END_MARKER = "\u0000end-of-value\u0000"
_END_JSON = '"\\u0000end-of-value\\u0000"'

# Jackson options matching Python's json module: no single quotes, no comments,
# no unquoted names, no leading zeros; NaN and Infinity accepted.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    # Numbers and strings of any length are JSON.
    "maxNumLen": str((1 << 31) - 1),
    "maxStringLen": str((1 << 31) - 1),
}


def _outside_strings(text: Column) -> Column:
    """JSON text with its string literals emptied.  Neither pattern nests, so long text is safe."""
    return F.regexp_replace(F.regexp_replace(text, r"(?s)\\.", ""), r'"[^"]*"', '""')


def _foreign_literal(text: Column) -> Column:
    """True for infinities that the parser reads but JSON text must not hold: +Infinity and INF."""
    suspect = text.contains("INF") | text.contains("+Infinity")
    return F.when(suspect, _outside_strings(text).rlike(r"INF|\+Infinity")).otherwise(F.lit(False))


def _wrapped(text: Column) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit("," + _END_JSON + "]")), "array<string>", STRICT_OPTIONS
    )


def _quote(text: Column) -> Column:
    """JSON string literal of a text value."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def _value_from(arr: Column, text: Column) -> Column:
    ok = F.coalesce((F.size(arr) == 2) & (F.get(arr, 1) == F.lit(_END_MARKER)) & ~_foreign_literal(text), F.lit(False))
    first = F.get(arr, 0)
    trimmed = strip_json_ws(text)
    return (
        F.when(~ok, F.lit(None).cast("string"))
        .when(first.isNull(), F.lit("null"))
        .when(trimmed.startswith('"'), _quote(first))
        # Spark writes a NaN or infinite number back as a quoted string, so a
        # value holding one keeps its own (valid, single-value) text instead.
        .when(trimmed.rlike("NaN|Infinity"), trimmed)
        .otherwise(first)
    )


def with_json_value(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add column ``out``: compact one-line JSON where ``text`` is exactly one JSON value, else null.

    Non-ASCII characters are kept as they are; ``\\uXXXX`` escapes are decoded.
    A JSON ``null`` gives the text ``null`` (not SQL NULL).
    The parsed array is staged as its own column, so the several tests made
    on it do not parse the text again when the projection runs interpreted.
    """
    staged = df.withColumn("__json_text", text).withColumn("__json_arr", _wrapped(F.col("__json_text")))
    return staged.withColumn(out, _value_from(F.col("__json_arr"), F.col("__json_text"))).drop(
        "__json_text", "__json_arr"
    )


def is_json_object_text(canonical: Column) -> Column:
    """True for canonical JSON text (from ``with_json_value``) that is an object."""
    return F.coalesce(canonical.startswith("{"), F.lit(False))


# Numbers that Spark's other JSON functions can't read: not finite, or hundreds of digits long.
_UNREADABLE = r"-?(?:NaN|Infinity|[0-9][0-9.eE+-]{399,})"
# Stand-ins for escaped characters; JSON text never holds raw control characters inside strings.
_BACKSLASH, _QUOTE = "\u0001", "\u0002"


def readable(canonical: Column) -> Column:
    """The same JSON text with unreadable numbers as null; text inside strings stays.

    Without escapes, the pieces between quotes are by turns outside and inside
    strings, which needs no pattern over the whole text.
    """
    plain = F.replace(F.replace(canonical, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    pieces = F.transform(
        F.split(plain, '"'),
        lambda piece, at: F.when(at % 2 == 0, F.regexp_replace(piece, _UNREADABLE, "null")).otherwise(piece),
    )
    joined = F.array_join(pieces, '"')
    return F.replace(F.replace(joined, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))


def as_variant(canonical: Column) -> Column:
    """Variant value of canonical JSON text, for typed access to its members.

    Spark's variant parser rejects NaN and infinities, which JSON text may hold
    here; such numbers are read as null instead of losing the whole value.
    """
    return F.coalesce(F.try_parse_json(canonical), F.try_parse_json(readable(canonical)))


def object_keys(canonical: Column) -> Column:
    """Top-level keys of a JSON object text."""
    return F.coalesce(F.json_object_keys(canonical), F.json_object_keys(readable(canonical)))


# Coarse JSON kinds by the leading word of a variant's schema; any other
# schema (BIGINT, DECIMAL, DOUBLE, ...) is a number.
_KIND_OF_SCHEMA = (("VOID", "null"), ("BOOLEAN", "boolean"), ("STRING", "string"), ("ARRAY", "array"), ("OBJECT", "object"))


def variant_kind(value: Column) -> Column:
    """Coarse JSON type of a variant: null, boolean, number, string, array, object.

    SQL NULL (an absent member) gives ``absent``.  The schema is computed once
    and looked up in a map, so the kind costs one schema per value.
    """
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_SCHEMA for x in pair])
    head = F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)
    return F.when(value.isNull(), F.lit("absent")).otherwise(F.coalesce(F.element_at(kinds, head), F.lit("number")))


def as_text(value: Column, name: str) -> Column:
    """Member as text: strings as they are, numbers and booleans as their JSON text."""
    return F.try_variant_get(value, "$." + name, "string")


def as_bigint(value: Column, name: str) -> Column:
    """Member as a 64-bit integer: integers, numbers truncated toward zero, strings of
    digits; anything else null."""
    return F.try_variant_get(value, "$." + name, "bigint")


def as_double(value: Column, name: str) -> Column:
    return F.try_variant_get(value, "$." + name, "double")


def as_array(value: Column, name: str) -> Column:
    """Member as an array of variants; null when absent or not an array."""
    return F.try_variant_get(value, "$." + name, "array<variant>")

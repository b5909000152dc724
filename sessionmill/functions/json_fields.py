"""Strict JSON parsing and typed access to the fields of schemaless values.

Spark's parsers stop after the first value, so they accept concatenated records and trailing
garbage. To detect these, a random sentinel is appended as the last array element or object field
before parsing. The parser only reaches the sentinel if the input is exactly one complete value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\r\n"
MAX_STRING_LENGTH = 2**31 - 1

_SENTINEL = secrets.randbits(63)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(MAX_STRING_LENGTH),
    "maxNumLen": str(MAX_STRING_LENGTH),
    # Spark serializes variants recursively, which can overflow an executor's stack at 1,100 levels.
    # Records nested beyond this limit are counted and reported like any other malformed record.
    "maxNestingDepth": "1000",
    "columnNameOfCorruptRecord": "_unfit",
}


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one strict JSON value, ignoring surrounding whitespace."""
    with_sentinel = F.concat(F.lit("["), text, F.lit(f",{_SENTINEL}]"))
    values = F.from_json(with_sentinel, "array<variant>", _JSON_OPTIONS)
    return F.get(values, 1).try_cast("bigint").eqNullSafe(_SENTINEL)


def starts_with_brace(text: Column) -> Column:
    """Check whether the first non-whitespace character is an opening brace."""
    return text.rlike(rf"\A[{JSON_WHITESPACE}]*\{{")


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and carriage returns."""
    return line.rlike(r"\A[ \t\r]*\z")


def parse_fields(text: Column, fields_ddl: str) -> Column:
    """Parse the fields in `fields_ddl` from an already validated JSON object, ignoring the rest.

    A string field accepts any value and returns non-strings as JSON text. A variant field also
    preserves the original JSON type.
    """
    return F.from_json(text, f"struct<{fields_ddl}>", _JSON_OPTIONS)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the given fields into a struct, or null unless `text` is exactly one strict JSON object."""
    schema = f"{fields_ddl}, _seal: bigint, _unfit: string"
    sentinel_suffix = F.lit(f',"_seal":{_SENTINEL}}}')
    # Fast path: most inputs end with the closing brace, so just drop the last byte.
    without_brace = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    ).cast("string")
    with_sentinel = F.when(
        text.endswith("}"), F.concat(without_brace, sentinel_suffix)
    ).otherwise(F.regexp_replace(text, rf"\}}[{JSON_WHITESPACE}]*\z", sentinel_suffix))
    # Spark flags both syntax errors and field type mismatches as corrupt records. These rows are
    # rare, so retry them with the slower variant parser, which only rejects syntax errors.
    normalised = F.when(
        starts_with_brace(text) & is_json(text), F.to_json(F.try_parse_json(text))
    )

    def validate_or_retry(parsed: Column) -> Column:
        retried = F.when(parsed["_unfit"].isNotNull(), parse_fields(normalised, schema))
        return retried.when(parsed["_seal"] == _SENTINEL, parsed)

    # Bind the parse to a lambda variable so it runs once, however often it is referenced.
    return F.transform(F.array(parse_fields(with_sentinel, schema)), validate_or_retry)[
        0
    ]


def explode_non_null(value: Column) -> Column:
    """Wrap `value` in a generator expression, dropping rows where it is null.

    Catalyst inlines a regular column's parse expression into every downstream filter on it. Using
    a generator prevents this repeated parsing.
    """
    return F.explode(F.array_compact(F.array(value)))


def or_empty(text: Column) -> Column:
    """Return a field's text, or '' if it is missing or null."""
    return F.coalesce(text, F.lit(""))


def as_text(value: Column) -> Column:
    """Cast a variant to text: strings unchanged, null as '', other types as compact, sorted JSON."""
    return or_empty(value.try_cast("string"))


def as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the variant's value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_long(text: Column, value: Column) -> Column:
    """Cast a field to bigint if it is a 64-bit integer or a string of digits, otherwise return 0.

    `text` is enough in almost all cases. The variant `value` is only evaluated to distinguish a
    negative number from a string that looks like one, so it can be an expensive expression.
    """
    signed_check = F.when(text.startswith("-"), F.schema_of_variant(value) == "BIGINT")
    is_integer = signed_check.otherwise(text.rlike(r"\A[0-9]+\z"))
    return F.coalesce(F.when(is_integer, text.try_cast("bigint")), F.lit(0))


def as_struct_array(value: Column, fields_ddl: str) -> Column:
    """Cast a variant to an array of structs with the given fields, or null if it is not an array.

    Non-object elements become nulls and keep their positions.
    """
    return value.try_cast(f"array<struct<{fields_ddl}>>")

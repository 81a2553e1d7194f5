"""Strict parsing of untrusted text. Invalid input becomes null instead of failing the job."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.schemas import Columns, to_ddl

# Spark's casts also accept "1.5", " 7", "2026-9" and "now", so validate the format before casting.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = (
    DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse a base-10 string as a 64-bit integer."""
    return _cast_matching(text, INTEGER_PATTERN, "bigint")


def parse_date(text: Column) -> Column:
    """Parse a date in YYYY-MM-DD format."""
    return _cast_matching(text, DATE_PATTERN, "date")


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as `timestamp_ntz`, dropping any offset without converting the time."""
    return _cast_matching(text, TIME_PATTERN, "timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as an instant, assuming UTC if it has no offset."""
    return _cast_matching(text, TIME_PATTERN, "timestamp")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every pushed-down filter, which would parse
    the same text several times. A single-row generator blocks that predicate pushdown.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


# Spark's JSON parsers ignore trailing content after the first value. To detect it, the parsers below wrap the
# input in an array with an unguessable sentinel, and accept it only if the sentinel is the second element.
_SENTINEL = secrets.token_hex(6)


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    return _has_sentinel(_parse_variant_with_sentinel(text))


def with_nested_json(
    rows: DataFrame, text: Column, data_type: str, output_col: str
) -> DataFrame:
    """Parse a nested JSON object into the struct or map type `data_type`; null if the input is not an object.

    Keys are case-sensitive. A field with a mismatched type becomes null without affecting the other fields.
    """
    document = F.when(
        _has_sentinel(F.col("_values")), F.try_variant_get("_values", "$[0]", data_type)
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(rows, _values=_parse_variant_with_sentinel(text)),
        **{output_col: document},
    ).drop("_values")


def with_flat_json(
    rows: DataFrame, text: Column, schema: Columns, output_col: str
) -> DataFrame:
    """Parse top-level members of a JSON object as `string` or `array<string>`; null unless it is an object.

    It is about twice as fast as `with_document`. A string field gives any other value's JSON text, and
    an array field is null unless its value is an array. At least one field must be a string.
    """
    record = _unwrap_single_element(F.col("_json"), schema)
    lenient_schema = {
        field: data_type if data_type == "string" else "variant"
        for field, data_type in schema.items()
    }
    if lenient_schema != schema:
        # A non-array value in an array field marks the whole record as malformed, so retry with the slower lenient schema.
        fallback_record = _unwrap_single_element(
            _parse_wrapped_json(F.when(record.isNull(), text), lenient_schema), schema
        )
        record = F.coalesce(
            record, fallback_record.try_cast(f"struct<{to_ddl(schema)}>")
        )
    return (
        with_columns_evaluated_once(rows, _json=_parse_wrapped_json(text, schema))
        .withColumn(output_col, record)
        .drop("_json")
    )


def _parse_variant_with_sentinel(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))


def _has_sentinel(values: Column) -> Column:
    return F.try_variant_get(values, "$[1]", "string").eqNullSafe(_SENTINEL)


def _parse_wrapped_json(text: Column, schema: Columns) -> Column:
    """Parse the text inside a wrapper object, since only objects support the corrupt record column.

    The sentinel is also the wrapper's key, so the input cannot inject a duplicate key.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        text,
        F.lit(f',{{"{_sentinel_field(schema)}":"{_SENTINEL}"}}]}}'),
    )
    return F.from_json(
        wrapped,
        f"`{_SENTINEL}` array<struct<{to_ddl(schema)}>>, malformed string",
        _STRICT_JSON,
    )


def _unwrap_single_element(parsed: Column, schema: Columns) -> Column:
    has_sentinel = F.get(parsed[_SENTINEL], 1)[_sentinel_field(schema)] == _SENTINEL
    return F.when(
        parsed["malformed"].isNull() & has_sentinel, F.get(parsed[_SENTINEL], 0)
    )


def _sentinel_field(schema: Columns) -> str:
    return next(name for name, data_type in schema.items() if data_type == "string")

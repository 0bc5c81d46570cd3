"""Strict parsers for text from feeds and files. Malformed input returns null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts accept whitespace, missing fields and suffixes, so validate the format before casting.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
MINUTE_PATTERN = DATE_PATTERN + r" \d\d:\d\d"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so downstream filters reuse it instead of re-evaluating it. Use as a top-level column."""
    return F.explode(F.array(value))


def null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it meets ``condition``, else null. Unlike ``when``, this evaluates ``value`` only once."""
    return F.get(F.filter(F.array(value), condition), 0)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def local_date(text: Column) -> Column:
    """Parse the date before any ``T``. Applying the UTC offset could shift local midnight to the previous day."""
    return parse_iso_date(F.substring_index(text, "T", 1))


def clock_minute(text: Column) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm`` format as ``TIMESTAMP_NTZ``."""
    return _cast_if_matches(text, MINUTE_PATTERN, "timestamp_ntz")


def decimal_number(text: Column) -> Column:
    """Strictly parse a finite decimal number, with optional sign and exponent, as a double."""
    return finite_or_null(_cast_if_matches(text, DECIMAL_PATTERN, "double"))


def parse_json_number(value: Column) -> Column:
    """Convert a variant holding a finite JSON number to a double. Strings stay quoted, so "12" returns null."""
    return finite_or_null(F.to_json(value).try_cast("double"))


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse exactly one complete JSON value using ``schema``; return null for any other input.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    # Spark's JSON parsers ignore anything after the first value. Wrap the text in an envelope that ends with
    # its checksum, so truncated input or trailing content fails validation.
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"content":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    envelope_schema = f"struct<content: array<{schema}>, seal: bigint>"
    # The variant parser rejects duplicate keys, which JSON allows, so fall back to from_json. It tolerates
    # syntax errors in fields it converts but not in fields it skips, so validate with the content skipped.
    well_formed = F.from_json(envelope, "seal bigint", STRICT_JSON_OPTIONS)[
        "seal"
    ].isNotNull()
    parsed = F.coalesce(
        F.try_parse_json(envelope).try_cast(envelope_schema),
        F.when(
            well_formed, F.from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS)
        ),
    )
    validated = null_unless(
        parsed,
        lambda record: (record["seal"] == checksum) & (F.size(record["content"]) == 1),
    )
    return F.get(validated["content"], 0)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one complete JSON object, regardless of its fields."""
    return parse_json_document(text, "struct<any_member: string>").isNotNull()


def jsonp_argument(text: Column) -> Column:
    """Extract the JSONP payload between the first ``(`` and the last ``)``, or an empty string if there is none."""
    return F.regexp_extract(text, r"(?s)\A[^(]*+\((.*)\)", 1)

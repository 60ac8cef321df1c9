"""Strict parsing of text fields. Values that do not match the expected format become null.

Spark's built-in casts are too lenient for raw files: they accept ``" 12"``, ``"+3"``, ``"NaN"`` and
``"2016-2"``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_csv,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from feverline.functions.columns import ColumnOrName, as_column

ASCII_WHITE_SPACE = " \t\n\v\f\r"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_CSV_FIELD_PATTERN = r',"?((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*)'

# On a line with more fields than this, Spark's CSV parser fails the job even in permissive mode.
_CSV_MAX_COLUMNS = 20_480


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_unsigned_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a bigint, returning null on overflow."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal number with an optional minus sign and an optional fractional part."""
    return _cast_if_matches(text, r"-?[0-9]+(?:\.[0-9]+)?", data_type)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp as ``timestamp_ntz``."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` alone would keep tabs and CRs."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def strip_trailing_cr(line: ColumnOrName) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_csv_record(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of untrimmed strings, with empty fields as null.

    The extra ``malformed`` field is null only if the line has exactly the expected fields.
    """
    schema = ", ".join(f"`{name}` string" for name in (*field_names, "malformed"))
    options = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    is_oversized = (octet_length(line) >= _CSV_MAX_COLUMNS) & (
        size(parse_csv_fields(line)) > len(field_names)
    )
    safe_line = when(is_oversized, "," * len(field_names)).otherwise(
        strip_trailing_cr(line)
    )
    return from_csv(safe_line, lit(schema), options)


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into an array, for files whose column count is not known in advance."""
    text = strip_trailing_cr(line)
    fields = regexp_extract_all(concat(lit(","), text), lit(_CSV_FIELD_PATTERN))
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(text.contains('"'), unescaped).otherwise(split(text, ","))

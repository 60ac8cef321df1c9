"""Strict parsing of JSON payloads that may be empty, truncated or not JSON at all."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
)

from feverline.functions.columns import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_json_object(body: ColumnOrName, data_type: str) -> Column:
    """Parse the body as exactly one JSON object of type ``data_type``, or return null.

    ``from_json`` ignores anything after the first complete object. To detect trailing content, the
    body is wrapped between two occurrences of a random sentinel key, and the parsed result must
    contain exactly one object between them. String fields accept any JSON value, so a struct or
    map of strings fails only on invalid syntax.
    """
    prefix = f'{{"{_SENTINEL_KEY}":{{"":['
    suffix = f'],"{_SENTINEL_KEY}":[]}}}}'
    wrapper = from_json(
        concat(lit(prefix), as_column(body), lit(suffix)),
        f"{_SENTINEL_KEY} map<string, array<{data_type}>>, malformed string",
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "malformed"},
    )

    def extract_single_object(parsed: Column) -> Column:
        items = get(map_values(parsed[_SENTINEL_KEY]), 0)
        keys_match = map_keys(parsed[_SENTINEL_KEY]) == array(
            lit(""), lit(_SENTINEL_KEY)
        )
        return when(
            parsed["malformed"].isNull() & keys_match & (size(items) == 1),
            get(items, 0),
        )

    # Bind the wrapper to a lambda variable so that its four references share a single parse.
    return get(transform(array(wrapper), extract_single_object), 0)


def blank_json_strings(body: ColumnOrName) -> Column:
    """Replace every string value in valid JSON with an empty string, preserving the keys.

    When read as text, a string containing ``{}`` or ``5`` is indistinguishable from that object or
    number.
    """
    key_or_value_pattern = (
        rf'("{_STRING_CONTENT_PATTERN}"\s*:)|("){_STRING_CONTENT_PATTERN}(")'
    )
    return regexp_replace(body, key_or_value_pattern, "$1$2$3")


def parse_json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Extract a JSON integer from a variant; values like ``"1"``, ``1.0`` and ``true`` yield null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", data_type)
    )

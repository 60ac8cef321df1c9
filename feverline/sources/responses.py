"""Read and parse saved responses from the surveillance feed API.

Responses are stored as JSON Lines, one line per request with the raw body in ``json_body``. A
response is successful if its body is a single complete JSON object whose ``result`` is the
integer 1; its records are then in the ``epidata`` array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    posexplode,
    when,
    zip_with,
)

from feverline.functions.columns import with_columns_no_pushdown
from feverline.functions.payloads import (
    STRICT_JSON_OPTIONS,
    parse_json_integer,
    parse_json_object,
    blank_json_strings,
)
from feverline.sources.archive import (
    SCHEMAS,
    file_stream_reader,
    is_archive,
    read_saved_responses,
    read_archive_stream,
)
from feverline.storage.scratch import checkpoint

RESULT_SUCCESS = 1
RESULT_UNREADABLE = 0
VIEW_FEED = "wiki"
ILI_FEED = "fluview"

ENVELOPE_SCHEMA = "struct<result variant, message string>"
RECORD_SCHEMA = (
    "struct<article string, region string, epiweek int, issue int, count bigint, "
    "ili double, wili double>"
)
RESPONSE_SCHEMA = (
    f"struct<result variant, message string, epidata array<{RECORD_SCHEMA}>>"
)

# Later responses, and later records within a response, supersede earlier ones.
FETCH_ORDER = ("response_id", "record_no")


class FeedError(RuntimeError):
    """Raised when a strict read encounters a failed response."""

    def __init__(self, response_id: int, result_code: int | None, message: str | None):
        super().__init__(
            f"response {response_id} failed with result {result_code}: {message}"
        )
        self.response_id = response_id
        self.result_code = result_code
        self.message = message


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses as ``response_id, feed, request_params, fetched_at, json_body``."""
    return read_saved_responses(spark, path, "feed_responses")


def read_responses_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream responses as they are saved to a directory."""
    if is_archive(path):
        return read_archive_stream(spark, path, "feed_responses")
    return file_stream_reader(spark).json(path, SCHEMAS["feed_responses"])


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Replace each body with its ``envelope`` and ``result``, without parsing the records."""
    return _parse_json_body(responses, parse_json_object("json_body", ENVELOPE_SCHEMA))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse like ``parse_envelopes``, but include the records. Well-formed bodies are parsed once.

    Checkpoint the result when extracting both records and failures from it.
    """

    def extract_raw_records(body: Column | str) -> Column:
        return from_json(body, "epidata array<string>", STRICT_JSON_OPTIONS)["epidata"]

    def parse_record(record_json: Column, blanked_json: Column) -> Column:
        return when(
            blanked_json.startswith("{"),
            from_json(record_json, RECORD_SCHEMA, STRICT_JSON_OPTIONS),
        )

    # A single type mismatch fails the typed parse; only then fall back to parsing each record.
    fallback_records = zip_with(
        extract_raw_records("json_body"),
        extract_raw_records(blank_json_strings("json_body")),
        parse_record,
    )
    fallback = parse_json_object("json_body", ENVELOPE_SCHEMA).withField(
        "epidata", fallback_records
    )
    typed = parse_json_object("json_body", RESPONSE_SCHEMA)
    return _parse_json_body(responses, coalesce(typed, fallback))


def feed_failures(parsed: DataFrame) -> DataFrame:
    """Return the failed requests to retry, with ``reason``, ``result_code`` and ``message``.

    The reason is ``unreadable`` (code 0), ``error`` (the API's code) or ``no_result``.
    """
    is_unreadable = isnull("envelope")
    reason = (
        when(is_unreadable, "unreadable")
        .when(isnull("result"), "no_result")
        .otherwise("error")
    )
    return parsed.filter(~col("result").eqNullSafe(RESULT_SUCCESS)).select(
        "response_id",
        "feed",
        "request_params",
        reason.alias("reason"),
        when(is_unreadable, RESULT_UNREADABLE)
        .otherwise(col("result").try_cast("int"))
        .alias("result_code"),
        "envelope.message",
    )


def response_records(parsed: DataFrame, feed: str | None = None) -> DataFrame:
    """Explode successful ``parse_responses`` rows into typed records, optionally for one feed.

    Fields that are missing or have the wrong JSON type become null, and the record is kept.
    Non-object elements are also kept, with all fields null.
    """
    if feed is not None:
        parsed = parsed.filter(col("feed") == feed)
    return (
        parsed.filter(col("result") == RESULT_SUCCESS)
        .select(
            "response_id",
            "feed",
            posexplode("envelope.epidata").alias("position", "record"),
        )
        .select(
            "response_id",
            (col("position") + 1).alias("record_no"),
            "feed",
            "record.article",
            col("record.region").alias("region_code"),
            "record.epiweek",
            "record.issue",
            col("record.count").alias("view_count"),
            "record.ili",
            "record.wili",
        )
    )


def read_feed_records(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read the responses saved at ``path`` and return their ``response_records``.

    With ``strict``, raise ``FeedError`` for the earliest failed response.
    """
    parsed = parse_responses(read_responses(spark, path))
    if strict:
        parsed = checkpoint(parsed)
        if failure := feed_failures(parsed).orderBy("response_id").first():
            raise FeedError(
                failure.response_id,
                failure.result_code,
                failure.message or failure.reason,
            )
    return response_records(parsed)


def _parse_json_body(responses: DataFrame, envelope: Column) -> DataFrame:
    parsed = with_columns_no_pushdown(responses, envelope=envelope).drop(
        "json_body", "fetched_at"
    )
    return parsed.withColumn("result", parse_json_integer(col("envelope.result")))

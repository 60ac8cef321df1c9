"""Append to relational tables over JDBC. Database errors always propagate to the caller."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import batched
from math import ceil
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from feverline.storage.files import Files
from feverline.storage.scratch import new_scratch_path, is_local_mode

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.feverline.jdbc."


@dataclass(frozen=True)
class Database:
    """Caller-supplied connection settings. ``properties`` holds JDBC options and credentials."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def text_type(self, length: int) -> str:
        """Return a VARCHAR for ``length`` code points. Derby counts UTF-16 units, up to two each."""
        return f"VARCHAR({length * (2 if self.url.startswith('jdbc:derby:') else 1)})"

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a JDBC connection for statements that Spark's reader and writer cannot issue."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            yield connection


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.feverline.jdbc.url``.

    Other settings with the same prefix become JDBC properties. If the URL is unset, local mode
    falls back to a new embedded database that only this process can access.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if url := settings.pop("url", None):
        return Database(url, settings)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    folder = new_scratch_path(spark, "database")
    log.warning(
        "%surl is not set; using a new embedded database in %s", SETTINGS_PREFIX, folder
    )
    return embedded_database(spark, folder)


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return a Derby database embedded in Spark's JVM, for local mode. It does not open a port."""
    Files(spark, folder).make_folder(folder)
    local_path = urlparse(folder).path
    java_system = getattr(spark._jvm, "java.lang.System")
    # Derby would otherwise write its log to the working directory.
    java_system.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{local_path}/derby.log"
    )
    return Database(f"jdbc:derby:{local_path}/data;create=true", connections=4)


def append_jdbc(
    rows: DataFrame, database: Database, table: str, column_types: str
) -> None:
    """Append in batches over a bounded number of connections, creating the table if needed."""
    rows.write.options(
        batchsize=database.batch_size,
        numPartitions=database.connections,
        createTableColumnTypes=column_types,
    ).jdbc(database.url, table, "append", dict(database.properties))


def append_exactly_once(
    rows: DataFrame, database: Database, table: str, column_types: str
) -> None:
    """Atomically append distinct rows to an existing table, writing each exactly once.

    If an executor is lost just after a task commits, the retry writes duplicate rows. Tasks
    therefore write to a staging table, and a single statement inserts its distinct rows. A row
    hash distinguishes rows that the database collation treats as equal, e.g. ``"a"`` and ``"a "``.
    """
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
    # Repartition so the connection limit does not reduce the parallelism of upstream stages.
    staged = rows.withColumn("row_digest", xxhash64(*rows.columns))
    staged = staged.repartition(database.connections, "row_digest")
    append_jdbc(staged.limit(0), database, staging_table, column_types)
    with (
        database.connect(rows.sparkSession) as connection,
        closing(connection.createStatement()) as statement,
    ):
        try:
            append_jdbc(staged, database, staging_table, column_types)
            columns = ", ".join(
                _quote_identifier(connection, name) for name in rows.columns
            )
            statement.executeUpdate(
                f"INSERT INTO {table} ({columns}) "
                f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
            )
        finally:
            statement.executeUpdate(f"DROP TABLE {staging_table}")


def read_matching(
    spark: SparkSession,
    database: Database,
    table: str,
    column: str,
    values: Sequence[str],
) -> DataFrame:
    """Read rows whose string ``column`` is in ``values``, using parallel connections."""
    with database.connect(spark) as connection:
        quoted_column = _quote_identifier(connection, column)
    literals = ["'" + value.replace("'", "''") + "'" for value in sorted(values)]
    batches = batched(literals, max(1, ceil(len(literals) / database.connections)))
    predicates = [f"{quoted_column} IN ({', '.join(batch)})" for batch in batches] or [
        "1 = 0"
    ]
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=dict(database.properties)
    )


def _quote_identifier(connection, column: str) -> str:
    """Quote a column name the same way Spark does when it creates a table."""
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"

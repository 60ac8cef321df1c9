"""Small test corpora. All texts are synthetic, and some are intentionally garbled."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = """
    key row data spans cut kept fingerprint component_id root leader statistics rule bad words draw
    document domain epoch n_tokens budget identity score sums guess coded ids start dotted.name
""".split()

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ru te sa no vé di pu"
) -> str:
    """Generate a text of random words with up to four syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


EDGE_CASE_ROWS = [
    (1, random_text(1, 300)),
    (1, random_text(1, 300)),
    (1, random_text(2, 120)),
    (None, random_text(3, 120)),
    (None, random_text(2, 120)),
    (None, None),
    (-4, None),
    (5, ""),
    (6, " \t\r\n\x0b\x0c "),
    (7, "One"),
    (8, "ONE  two\nThree"),
    (
        9,
        "É\u00a0ü \u2003 日本語 😀😀 \x00\x1c\x85 it's they'll 12345 <|endoftext|>  \n\n x ",
    ),
    (10, "a" * 3000),
    (11, "ab " * 700),
    (12, "line one\n\nline one\n \n \nline one\r\n#1 | $2 & <b>"),
    (13, "1234 5678 ... !!!"),
    (2**40, random_text(4, 60_000)),
]


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame of up to two partitions, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def corpus(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from rows of ID and text, with optional language and source."""
    padded_rows = [(*(*row, None, None)[:4], len(row[1] or "")) for row in rows]
    return frame(spark, padded_rows, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))

"""Helpers that convert archived tables back to their raw gzip, CSV, JSON and text source files."""

import csv
import gzip
import json
import os
import shutil
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq

ALWAYS_PARQUET = ("hourly_views", "weekly_views", "ili_records", "feed_records")


def write_lines(
    path: Path, lines: Iterable[str], arrived_at: datetime | None = None
) -> str:
    """Write a text file, compressed if its name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    if arrived_at is not None:
        os.utime(path, (arrived_at.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(path)


def write_json_lines(path: Path, records: Iterable[dict]) -> str:
    """Write one JSON object per line."""
    return write_lines(
        path, (json.dumps(record, default=datetime.isoformat) for record in records)
    )


def write_csv(path: Path, records: list[dict]) -> str:
    """Write a CSV file with a header, quoting where needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, records[0])
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def write_delivered_files(archive_dir: Path, output_dir: Path) -> str:
    """Write the Parquet tables in ``archive_dir`` to ``output_dir`` in their source formats."""

    def read_rows(table: str, *sort_keys: str) -> list[dict]:
        records = pq.read_table(archive_dir / f"{table}.parquet").to_pylist()
        return sorted(records, key=itemgetter(*sort_keys)) if sort_keys else records

    get_line = itemgetter("raw_line")
    logs = groupby(
        read_rows("pagecount_lines", "file_path"), itemgetter("file_path", "arrived_at")
    )
    for (path, arrived_at), lines in logs:
        write_lines(
            output_dir / "pagecount_lines" / path, map(get_line, lines), arrived_at
        )
    for table in ("matrix_lines", "case_report_lines"):
        for name, lines in groupby(
            read_rows(table, "file_name", "line_no"), itemgetter("file_name")
        ):
            write_lines(output_dir / table / name, map(get_line, lines))
    write_lines(
        output_dir / "watchlist_lines", map(get_line, read_rows("watchlist_lines"))
    )
    write_lines(
        output_dir / "dated_target_lines",
        map(get_line, read_rows("dated_target_lines", "line_no")),
    )
    for table in ("feed_responses", "daily_view_responses"):
        write_json_lines(output_dir / table / "saved.jsonl", read_rows(table))
    write_csv(output_dir / "forum_comments" / "all.csv", read_rows("forum_comments"))
    for table in ALWAYS_PARQUET:
        shutil.copyfile(
            archive_dir / f"{table}.parquet", output_dir / f"{table}.parquet"
        )
    return str(output_dir)

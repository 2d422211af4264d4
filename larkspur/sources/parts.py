"""Tables that grow by numbered batches and are merged while writers and readers go on.

Each part is a folder ``<first>-<last>-<merges>`` that holds the batches of that range.  A part counts
once its ``_SUCCESS`` file exists and is never changed afterwards; merging writes the rows of neighbouring
parts to a new, wider one.  A reader takes the widest parts, so it sees every batch exactly once,
whenever it looks and wherever a writer or a merge stopped.  Replaced parts stay on disk for readers that
still use them; :func:`replaced_parts` lists them for a cleaning job.  One merge may run at a time."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from larkspur.sources.tables import child_names, path_exists, path_size

# Size that merged files aim at.
FILE_BYTES = 128 * 1024 * 1024

_NAME = re.compile(r"^(\d+)-(\d+)-(\d+)$")


class Part(NamedTuple):
    first: int
    last: int
    merges: int

    def path(self, root: str) -> str:
        return f"{root}/{self.first}-{self.last}-{self.merges}"


def _written_parts(spark: SparkSession, root: str) -> list[Part]:
    """All parts, started or complete; for each first batch the widest and latest merged come first."""
    found = [Part(*map(int, match.groups())) for match in map(_NAME.match, child_names(spark, root)) if match]
    return sorted(found, key=lambda part: (part.first, -part.last, -part.merges))


def current_parts(spark: SparkSession, root: str) -> list[Part]:
    """The parts that hold every complete batch exactly once, in order."""
    parts, covered = [], -1
    for part in _written_parts(spark, root):
        if part.first > covered and path_exists(spark, f"{part.path(root)}/_SUCCESS"):
            parts.append(part)
            covered = part.last
    return parts


def replaced_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders whose rows a merge has written elsewhere: no new reader opens them."""
    current = current_parts(spark, root)
    return [part.path(root) for part in _written_parts(spark, root)
            if any(wide != part and wide.first <= part.first and part.last <= wide.last for wide in current)]


def add_batch(rows: DataFrame, root: str, number: int) -> None:
    """Add ``rows`` as batch ``number``; a batch that is already complete stays as it is."""
    path = Part(number, number, 0).path(root)
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)


def read_parts(spark: SparkSession, root: str, schema: str, after: int = -1) -> DataFrame:
    """The rows of all complete batches; with ``after``, of the parts that hold later batches than it."""
    paths = [part.path(root) for part in current_parts(spark, root) if part.last > after]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_parts(spark: SparkSession, root: str, schema: str, file_bytes: int = FILE_BYTES,
                combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge neighbouring parts that have more files than their size needs.

    Parts of full-sized files are left alone, so a merge costs what came since the last one plus at
    most one file.  ``combine`` may add up rows that belong together, such as partial totals."""
    run: list[tuple[Part, int, int]] = []
    for part in current_parts(spark, root):
        size, files = path_size(spark, part.path(root))
        if size >= file_bytes and files <= _files_for(size, file_bytes):
            _merge_run(spark, root, schema, run, file_bytes, combine)
            run = []
        else:
            run.append((part, size, files))
    _merge_run(spark, root, schema, run, file_bytes, combine)


def _files_for(size: int, file_bytes: int) -> int:
    return max(1, -(-size // file_bytes))


def _merge_run(spark: SparkSession, root: str, schema: str, run: list[tuple[Part, int, int]], file_bytes: int,
               combine: Callable[[DataFrame], DataFrame]) -> None:
    wanted = _files_for(sum(size for _, size, _ in run), file_bytes)
    if sum(files for _, _, files in run) <= wanted:
        return
    parts = [part for part, _, _ in run]
    merged = Part(parts[0].first, parts[-1].last, max(part.merges for part in parts) + 1)
    rows = spark.read.schema(schema).parquet(*[part.path(root) for part in parts])
    combine(rows).coalesce(wanted).write.mode("overwrite").parquet(merged.path(root))

"""A stored ledger of invoice totals that grows file by file and counts no file twice.

Each load is one batch of :mod:`larkspur.sources.parts`.  It holds the totals that its new files add
(``kind`` 'invoice') and the names of those files (``kind`` 'file') in a single table.  Both become
visible at once, so a load that stopped half-way has counted nothing and is simply run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans.invoice_csv import parse_invoice_lines, valid_invoice_rows
from larkspur.sources.parts import add_batch, current_parts, merge_parts, read_parts

_SCHEMA = "kind STRING, name STRING, n_lines BIGINT, n_units BIGINT, amount DOUBLE, n_files BIGINT"
_TOTALS = ("n_lines", "n_units", "amount", "n_files")


def _add_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _TOTALS])


def new_files(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """The CSV lines (``file_name``, ``line_no``, ``line``) of files that the ledger doesn't know."""
    known = read_parts(spark, root, _SCHEMA).where("kind = 'file'").select(F.col("name").alias("_known")).distinct()
    return lines.join(known, F.col("file_name").eqNullSafe(F.col("_known")), "left_anti")


def load_files(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Add the files of ``lines`` that are new to the ledger below ``root``, each file whole."""
    fresh = new_files(spark, root, lines)
    files = fresh.select(F.lit("file").alias("kind"), F.col("file_name").alias("name")).distinct()
    if files.isEmpty():
        return
    rows = valid_invoice_rows(parse_invoice_lines(fresh)).where("InvoiceNo is not null")
    # One row per invoice and file first, so an invoice with very many lines is added up in every task.
    per_file = rows.groupBy("InvoiceNo", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("Quantity").cast("bigint")).alias("n_units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("amount"))
    counted = per_file.select(F.lit("invoice").alias("kind"), F.col("InvoiceNo").alias("name"), "n_lines", "n_units",
                              "amount", F.col("file_name").isNotNull().cast("bigint").alias("n_files"))
    add_batch(_add_up(counted, "kind", "name").unionByName(files, allowMissingColumns=True), root,
              last_load(spark, root) + 1)
    merge_parts(spark, root, _SCHEMA, combine=lambda parts: _add_up(parts, "kind", "name"))


def last_load(spark: SparkSession, root: str) -> int:
    """Number of the newest load, from 0; -1 for an empty ledger."""
    return max((part.last for part in current_parts(spark, root)), default=-1)


def changed_since(spark: SparkSession, root: str, load: int) -> DataFrame:
    """Present totals of all invoices that loads after ``load`` changed, and perhaps of others."""
    changed = read_parts(spark, root, _SCHEMA, after=load).where("kind = 'invoice'")
    return ledger(spark, root).join(changed.select(F.col("name").alias("InvoiceNo")), "InvoiceNo", "left_semi")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """``InvoiceNo``, ``n_lines``, ``n_units``, ``amount`` and ``n_files`` of every invoice."""
    totals = read_parts(spark, root, _SCHEMA).where("kind = 'invoice'")
    return _add_up(totals.withColumnRenamed("name", "InvoiceNo"), "InvoiceNo")

"""Retail warehouse jobs over the ``invoice_lines`` table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larkspur.jobs.common import save_and_read, source_key, table_dir
from larkspur.plans import invoice_csv, ledger, retail
from larkspur.sources.catalog import save_mart
from larkspur.sources.jdbc import load_jdbc, loaded_ids
from larkspur.sources.tables import read_table, table_files

log = logging.getLogger("larkspur.jobs.retail")


def _invoice(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def stock_extremes_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the best seller's peak line and the worst seller's trough line."""
    return save_and_read(spark, retail.stock_extremes(_invoice(spark, folder)),
                         "stock_extremes_mart")


def description_extremes_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the same mart keyed on the product description."""
    return save_and_read(spark, retail.description_extremes(_invoice(spark, folder)),
                         "description_extremes_mart")


def best_seller_peak_line(spark: SparkSession, folder: str) -> DataFrame:
    return retail.best_seller_peak_line(_invoice(spark, folder))


def worst_seller_trough_line(spark: SparkSession, folder: str) -> DataFrame:
    return retail.worst_seller_trough_line(_invoice(spark, folder))


def extreme_stock_codes(spark: SparkSession, folder: str) -> DataFrame:
    return retail.extreme_stock_codes(_invoice(spark, folder))


def quantity_by_description(spark: SparkSession, folder: str) -> DataFrame:
    return retail.quantity_by_description(_invoice(spark, folder))


def quantity_by_stock_code(spark: SparkSession, folder: str) -> DataFrame:
    return retail.quantity_by_stock_code(_invoice(spark, folder))


def lines_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return retail.lines_by_country(_invoice(spark, folder))


def item_quantity_levels(spark: SparkSession, folder: str) -> DataFrame:
    return retail.item_quantity_levels(_invoice(spark, folder))


def invoice_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleaned invoice table."""
    return save_and_read(spark, retail.invoice_clean(_invoice(spark, folder)), "invoice_clean")


def invoice_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the de-duplicated invoice table."""
    return save_and_read(spark, retail.invoice_dedup(_invoice(spark, folder)), "invoice_dedup")


def cancelled_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retail.cancelled_invoice_lines(_invoice(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.country_revenue(_invoice(spark, folder))


def monthly_invoice_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.monthly_invoice_revenue(_invoice(spark, folder))


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_purchase_summary(_invoice(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each month's new customers that buys again in every later month."""
    return retail.customer_retention(_invoice(spark, folder))


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the five products most often bought on the same invoice."""
    return retail.product_companions(_invoice(spark, folder))


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return retail.approx_distinct_customers_by_country(_invoice(spark, folder))


def invoice_csv_ingest(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                       jdbc_table: str | None = None) -> DataFrame:
    """Parse the raw invoice CSV lines, drop malformed lines (their number is logged),
    overwrite the warehouse ``invoice`` table with the typed rows and, when a database is
    configured (arguments, or ``spark.larkspur.jdbc.url`` / ``spark.larkspur.jdbc.table``),
    append the rows to its table, once for each state of the CSV files.  Returns the warehouse table."""
    return _load_invoices(spark, folder, "invoice", lambda rows: rows, jdbc_url, jdbc_table)


def retail_mart_refresh(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                        jdbc_table: str | None = None) -> DataFrame:
    """The whole retail job: load the invoice CSV lines like :func:`invoice_csv_ingest` with
    cleaned descriptions into the warehouse ``invoice`` table, then overwrite and return the mart of the
    best seller's peak line and the worst seller's trough line."""
    def clean(rows: DataFrame) -> DataFrame:
        return rows.withColumn("Description", retail.clean_description(F.col("Description")))

    loaded = _load_invoices(spark, folder, "invoice", clean, jdbc_url, jdbc_table)
    return save_and_read(spark, retail.stock_extremes(loaded, null_codes=True), "retail_mart")


def _load_invoices(spark: SparkSession, folder: str, name: str,
                   prepare: Callable[[DataFrame], DataFrame], jdbc_url: str | None,
                   jdbc_table: str | None) -> DataFrame:
    parsed = invoice_csv.parse_invoice_lines(read_table(spark, folder, "invoice_csv"))
    stats = Observation(name)
    rows = invoice_csv.valid_invoice_rows(parsed.observe(stats, invoice_csv.malformed_count(parsed)))
    path = table_dir(spark, name)
    save_mart(prepare(rows), path)
    log.warning("invoice CSV load dropped %s malformed lines", stats.get.get("malformed_lines"))
    loaded = spark.read.parquet(path)
    url = jdbc_url or spark.conf.get("spark.larkspur.jdbc.url", None)
    table = jdbc_table or spark.conf.get("spark.larkspur.jdbc.table", None)
    if url and table:
        files = repr(sorted(table_files(spark, folder, "invoice_csv")))
        load_jdbc(loaded, url, table, source_key(files))
    return loaded


def invoice_ledger(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                   jdbc_table: str | None = None) -> DataFrame:
    """Add the invoice CSV files that are new since the last run to the stored ledger of invoice totals,
    and return it.

    When a database is configured (arguments, or ``spark.larkspur.jdbc.url`` and
    ``spark.larkspur.jdbc.ledger``), its table gets the present totals of every invoice changed since it was
    last brought up to date, also by runs that stopped before they reached it.  The table belongs to this
    ledger alone."""
    name = f"invoice_ledger/{source_key(folder)}"
    root = table_dir(spark, f"{name}/totals")
    ledger.load_files(spark, root, read_table(spark, folder, "invoice_csv"))
    url = jdbc_url or spark.conf.get("spark.larkspur.jdbc.url", None)
    table = jdbc_table or spark.conf.get("spark.larkspur.jdbc.ledger", None)
    if url and table:
        done = max(map(int, loaded_ids(spark, url, table)), default=-1)
        newest = ledger.last_load(spark, root)
        if newest > done:
            changed = save_and_read(spark, ledger.changed_since(spark, root, done), f"{name}/changed")
            load_jdbc(changed, url, table, str(newest), key="InvoiceNo")
    return ledger.ledger(spark, root)


def invoice_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice CSV file: data lines, parsed rows, malformed and empty lines."""
    return invoice_csv.file_quality(read_table(spark, folder, "invoice_csv"))

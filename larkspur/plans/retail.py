"""Retail warehouse reports over invoice lines.

Input columns: ``InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
CustomerID, Country``.  Every line counts, repeated lines included, unless a report says
otherwise.  Group keys compare exactly and NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import local_invoice_time
from larkspur.operators.baskets import top_companions
from larkspur.operators.dedup import count_copies
from larkspur.operators.extremes import extreme_keys, extreme_rows

INVOICE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                   "UnitPrice", "CustomerID", "Country"]
LINE_COLUMNS = ["StockCode", "Description", "Quantity", "InvoiceDate", "Country"]

# Stock codes that are not products (postage, fees, adjustments) are text codes; product
# codes start with a digit.
PRODUCT_CODE = r"^[0-9]"
# Punctuation removed from descriptions by the cleaning step.
STRAY_PUNCTUATION = '.",'
# Leading or trailing white space, Unicode spaces included.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def is_cancellation(invoice_no: Column) -> Column:
    """A cancellation line's invoice number starts with ``C``."""
    return invoice_no.startswith("C")


def line_amount() -> Column:
    return F.col("Quantity") * F.col("UnitPrice")


# --- totals and rankings ---------------------------------------------------------------

def quantity_by(invoice: DataFrame, key: str) -> DataFrame:
    """``key, maks``: total quantity per key, largest first (negative quantities subtract)."""
    return (invoice.groupBy(key).agg(F.sum("Quantity").alias("maks"))
            .orderBy(F.col("maks").desc_nulls_last(), F.col(key).asc_nulls_last()))


def quantity_by_description(invoice: DataFrame) -> DataFrame:
    return quantity_by(invoice, "Description")


def quantity_by_stock_code(invoice: DataFrame) -> DataFrame:
    return quantity_by(invoice, "StockCode")


def lines_by_country(invoice: DataFrame) -> DataFrame:
    """``Country, coun``: lines with a stock code per country."""
    return invoice.groupBy("Country").agg(F.count("StockCode").alias("coun"))


def with_country_counts(invoice: DataFrame) -> DataFrame:
    """Each line with its country's line count (``coun``); lines without a country drop out,
    as in an inner join.  The per-country table has one row per country, so adaptive
    execution broadcasts it when its measured size is small."""
    counts = lines_by_country(invoice).where(F.col("Country").isNotNull())
    return invoice.join(counts, on="Country", how="inner")


def item_quantity_levels(invoice: DataFrame) -> DataFrame:
    """Distinct ``(StockCode, Description, Quantity)`` levels as ``maks``, largest first."""
    return (invoice.groupBy("StockCode", "Description", "Quantity")
            .agg(F.max("Quantity").alias("maks"))
            .select("StockCode", "Description", "maks")
            .orderBy(F.col("maks").desc_nulls_last(), "StockCode", "Description"))


def extreme_stock_codes(invoice: DataFrame) -> DataFrame:
    """``side, StockCode, sum_qty``: best (largest total quantity) and worst code."""
    totals = invoice.groupBy("StockCode").agg(F.sum("Quantity").alias("sum_qty"))
    return extreme_keys(totals, "StockCode", "sum_qty")


def _extreme_lines(invoice: DataFrame, key: str, tie_break: list[str],
                   null_keys: bool = False) -> DataFrame:
    rows = invoice if null_keys else invoice.where(F.col(key).isNotNull())
    totals = rows.groupBy(key).agg(F.sum("Quantity").alias("_total"))
    chosen = extreme_keys(totals, key, "_total", null_keys)
    # The line must carry a country; the key is chosen from all lines first.
    lines = rows.where(F.col("Country").isNotNull())
    return extreme_rows(lines, chosen, key, "Quantity", tie_break, LINE_COLUMNS)


def stock_extremes(invoice: DataFrame, null_codes: bool = False) -> DataFrame:
    """The retail mart: the largest line of the best-selling stock code (side ``best``) and
    the smallest line of the worst-selling one (side ``worst``).  With ``null_codes``, lines
    without a code compete as one group, and a side that they win has no line."""
    return _extreme_lines(invoice, "StockCode", ["Description", "InvoiceDate", "Country"], null_codes)


def description_extremes(invoice: DataFrame) -> DataFrame:
    """The same mart keyed on the exact product description; NULL descriptions ignored."""
    return _extreme_lines(invoice, "Description", ["StockCode", "InvoiceDate", "Country"])


def best_seller_peak_line(invoice: DataFrame) -> DataFrame:
    return stock_extremes(invoice).where(F.col("side") == "best").select(*LINE_COLUMNS)


def worst_seller_trough_line(invoice: DataFrame) -> DataFrame:
    return stock_extremes(invoice).where(F.col("side") == "worst").select(*LINE_COLUMNS)


# --- cleaning and de-duplication ---------------------------------------------------------

def clean_description(description: Column) -> Column:
    """Remove stray ``.``, ``"`` and ``,`` characters, then trim outer white space."""
    stripped = F.translate(description, STRAY_PUNCTUATION, "")
    return F.regexp_replace(stripped, OUTER_SPACE, "")


def invoice_clean(invoice: DataFrame) -> DataFrame:
    """Every line with a cleaned description and ``is_product`` (code starts with a digit)."""
    return invoice.select(
        *[clean_description(F.col(c)).alias(c) if c == "Description" else F.col(c)
          for c in INVOICE_COLUMNS],
        F.coalesce(F.col("StockCode").rlike(PRODUCT_CODE), F.lit(False)).alias("is_product"))


def invoice_dedup(invoice: DataFrame) -> DataFrame:
    """One row per distinct line (all eight columns) with its number of copies."""
    return count_copies(invoice.select(*INVOICE_COLUMNS), INVOICE_COLUMNS, "n_copies")


# --- revenue and customers ---------------------------------------------------------------

def cancelled_invoice_lines(invoice: DataFrame) -> DataFrame:
    """Per stock code with cancellations: cancelled quantity against quantity sold."""
    cancel = is_cancellation(F.col("InvoiceNo"))
    per_code = invoice.groupBy("StockCode").agg(
        F.count(F.when(cancel, F.lit(1))).alias("n_cancel_lines"),
        (-F.sum(F.when(cancel, F.col("Quantity")))).alias("cancelled_qty"),
        F.coalesce(F.sum(F.when(~cancel & (F.col("Quantity") > 0), F.col("Quantity"))),
                   F.lit(0)).cast("bigint").alias("sold_qty"))
    return (per_code.where(F.col("n_cancel_lines") > 0)
            .withColumn("cancelled_qty", F.col("cancelled_qty").cast("bigint"))
            .withColumn("cancel_rate", F.try_divide(F.col("cancelled_qty").cast("double"),
                                                    F.when(F.col("sold_qty") != 0,
                                                           F.col("sold_qty")).cast("double"))))


def country_revenue(invoice: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and distinct customers per country."""
    return invoice.groupBy("Country").agg(
        F.sum(line_amount()).alias("revenue"),
        F.countDistinct("InvoiceNo").alias("n_invoices"),
        F.countDistinct("CustomerID").alias("n_customers"))


def monthly_invoice_revenue(invoice: DataFrame) -> DataFrame:
    """Revenue, lines, invoices and cancelled revenue per calendar month of the invoice."""
    ts = local_invoice_time(F.col("InvoiceDate"))
    dated = invoice.select("InvoiceNo", "Quantity", "UnitPrice", F.to_date(ts).alias("_day"))
    cancel = is_cancellation(F.col("InvoiceNo"))
    return (dated.where(F.col("_day").isNotNull())
            .groupBy(F.trunc("_day", "month").alias("month"))
            .agg(F.sum(line_amount()).alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("InvoiceNo").alias("n_invoices"),
                 F.sum(F.when(cancel, line_amount()).otherwise(F.lit(0.0)))
                 .alias("cancelled_revenue")))


def customer_purchase_summary(invoice: DataFrame) -> DataFrame:
    """Per known customer: purchase invoices, total spend, first and last purchase time."""
    cancel = is_cancellation(F.col("InvoiceNo"))
    ts = local_invoice_time(F.col("InvoiceDate"))
    return (invoice.where(F.col("CustomerID").isNotNull())
            .groupBy("CustomerID")
            .agg(F.countDistinct(F.when(~cancel, F.col("InvoiceNo"))).alias("n_invoices"),
                 F.sum(line_amount()).alias("total_spent"),
                 F.min(F.when(~cancel, ts)).alias("first_purchase"),
                 F.max(F.when(~cancel, ts)).alias("last_purchase")))


def approx_distinct_customers_by_country(invoice: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country.

    With ``rsd=0.01`` the standard error is 1%, so a 5% error is a five-sigma event; small
    counts use the sketch's sparse (near exact) representation."""
    return invoice.groupBy("Country").agg(
        F.approx_count_distinct("CustomerID", rsd).alias("n_customers_approx"))


def customer_retention(invoice: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase: how many of each group bought in
    that month and in every later month with a purchase, and their share of the group.

    Purchases shrink to one row per customer and month before anything else is grouped."""
    day = F.to_date(local_invoice_time(F.col("InvoiceDate")))
    active = (invoice.where(F.col("CustomerID").isNotNull() & ~is_cancellation(F.col("InvoiceNo")))
              .select("CustomerID", F.trunc(day, "month").alias("month"))
              .where(F.col("month").isNotNull()).distinct())
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    later = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month"))
    counts = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("n_active") / F.col("cohort_size")))


def product_companions(invoice: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the ``k`` others bought together with it on the most invoices, and the
    ``share`` of its invoices that this is.  Cancellations, returns and codes that aren't products
    don't count; a product counts once per invoice."""
    bought = invoice.where(~F.startswith("InvoiceNo", F.lit("C")) & (F.col("Quantity") > 0)
                           & F.col("StockCode").rlike("^[0-9]")).select("InvoiceNo", "StockCode").distinct()
    sold = bought.groupBy("StockCode").agg(F.count("*").alias("n_invoices"))
    return (top_companions(bought, "InvoiceNo", "StockCode", k).withColumnRenamed("item", "StockCode")
            .join(sold, "StockCode")
            .select("StockCode", "rank", "companion", "n_together", (F.col("n_together") / F.col("n_invoices")).alias("share")))

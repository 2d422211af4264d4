"""Retail reports: equality with reference SQL on the invoice tables, and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import retail as jobs
from larkspur.plans import retail, retail_sql
from tests.helpers import assert_matches_sql

CASES = [
    ("stock_extremes_mart", retail_sql.STOCK_EXTREMES_SQL),
    ("description_extremes_mart", retail_sql.DESCRIPTION_EXTREMES_SQL),
    ("best_seller_peak_line", retail_sql.BEST_SELLER_PEAK_LINE_SQL),
    ("worst_seller_trough_line", retail_sql.WORST_SELLER_TROUGH_LINE_SQL),
    ("extreme_stock_codes", retail_sql.EXTREME_STOCK_CODES_SQL),
    ("quantity_by_description", retail_sql.QUANTITY_BY_DESCRIPTION_SQL),
    ("quantity_by_stock_code", retail_sql.QUANTITY_BY_STOCK_CODE_SQL),
    ("lines_by_country", retail_sql.LINES_BY_COUNTRY_SQL),
    ("item_quantity_levels", retail_sql.ITEM_QUANTITY_LEVELS_SQL),
    ("invoice_clean", retail_sql.INVOICE_CLEAN_SQL),
    ("invoice_dedup", retail_sql.INVOICE_DEDUP_SQL),
    ("cancelled_invoice_lines", retail_sql.CANCELLED_INVOICE_LINES_SQL),
    ("country_revenue", retail_sql.COUNTRY_REVENUE_SQL),
    ("monthly_invoice_revenue", retail_sql.MONTHLY_INVOICE_REVENUE_SQL),
    ("customer_purchase_summary", retail_sql.CUSTOMER_PURCHASE_SUMMARY_SQL),
    ("customer_retention", retail_sql.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    folder = f"{data_dir}/{scale}"
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, sql)


SCHEMA = ("InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, "
          "InvoiceDate STRING, UnitPrice DOUBLE, CustomerID STRING, Country STRING")


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_single_line_is_both_best_and_worst(spark):
    df = lines(spark, [("1", "A", "X", 5, "1/1/2022 1:00", 1.0, "7", "UK")])
    out = sorted(tuple(r) for r in retail.stock_extremes(df).collect())
    assert out == [("best", "A", "X", 5, "1/1/2022 1:00", "UK"),
                   ("worst", "A", "X", 5, "1/1/2022 1:00", "UK")]


def test_ties_go_to_smallest_code_and_first_line(spark):
    df = lines(spark, [
        ("1", "B", "Z", 10, "1/2/2022 1:00", 1.0, None, "UK"),
        ("2", "A", "Y", 4, "1/1/2022 1:00", 1.0, None, "UK"),
        ("3", "A", None, 6, "1/1/2022 1:00", 1.0, None, "FR"),
        ("4", "A", "W", 6, "1/3/2022 1:00", 1.0, None, "DE"),
        ("5", "C", "Q", 10, "1/1/2022 1:00", 1.0, None, None),
    ])
    best = retail.stock_extremes(df).where(F.col("side") == "best").collect()
    # A, B and C all total 10: A wins; its largest lines tie at 6, "W" sorts before NULL.
    assert [tuple(r) for r in best] == [("best", "A", "W", 6, "1/3/2022 1:00", "DE")]


def test_extreme_code_without_country_gives_no_row(spark):
    df = lines(spark, [("1", "A", "X", 50, "1/1/2022 1:00", 1.0, None, None),
                       ("2", "B", "Y", 1, "1/1/2022 1:00", 1.0, None, "UK")])
    sides = {r["side"]: r["StockCode"] for r in retail.stock_extremes(df).collect()}
    assert sides == {"worst": "B"}


def test_null_description_is_ignored_for_description_mart(spark):
    df = lines(spark, [("1", "A", None, 100, "1/1/2022 1:00", 1.0, None, "UK"),
                       ("2", "B", "Y", 3, "1/1/2022 1:00", 1.0, None, "UK")])
    out = {r["side"]: r["Description"] for r in retail.description_extremes(df).collect()}
    assert out == {"best": "Y", "worst": "Y"}


def test_clean_description_keeps_case_and_inner_spaces(spark):
    df = lines(spark, [("1", "POST", ' "Red,  mug." ', 1, "1/1/2022 1:00", 0.0, None, "UK"),
                       ("2", "10002A", None, 1, "1/1/2022 1:00", 0.0, None, "UK")])
    out = {r["StockCode"]: (r["Description"], r["is_product"])
           for r in retail.invoice_clean(df).collect()}
    assert out == {"POST": ("Red  mug", False), "10002A": (None, True)}


def test_invoice_time_parsing_is_strict(spark):
    df = lines(spark, [("1", "A", "X", 1, "2/29/2023 1:00", 2.0, "9", "UK"),
                       ("2", "A", "X", 1, "6/26/2023 9:05", 2.0, "9", "UK"),
                       ("C3", "A", "X", -1, "7/1/2023 9:05", 2.0, "9", "UK")])
    summary = retail.customer_purchase_summary(df).collect()[0]
    assert summary["n_invoices"] == 2
    assert str(summary["first_purchase"]) == "2023-06-26 09:05:00"
    assert str(summary["last_purchase"]) == "2023-06-26 09:05:00"
    months = {str(r["month"]): r["cancelled_revenue"]
              for r in retail.monthly_invoice_revenue(df).collect()}
    assert months == {"2023-06-01": 0.0, "2023-07-01": -2.0}


def test_mart_refresh_counts_lines_without_a_code(spark, scratch):
    # Made-up invoice file: most units carry no stock code, one line is malformed.
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    lines = [header, '1,10001,"MUG.",5,1/2/2023 9:05,1.0,7,France', "1,,LOST,90,1/2/2023 9:05,1.0,7,France",
             "1,10002,CUP,2,1/2/2023 9:05,1.0,7,France", "1,10002,CUP,x,1/2/2023 9:05,1.0,7,France"]
    spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                          "file_name STRING, line_no BIGINT, line STRING").write.parquet(f"{scratch}/invoice_csv.parquet")
    for _ in range(2):
        mart = jobs.retail_mart_refresh(spark, scratch).collect()
        assert [(r["side"], r["StockCode"], r["Description"], r["Quantity"]) for r in mart] == [("worst", "10002", "CUP", 2)]

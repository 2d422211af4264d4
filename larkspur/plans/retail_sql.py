"""Reference SQL for the retail reports, written for DuckDB over the raw ``invoice_lines``
table.  Tests run each statement and compare it with the DataFrame plan of the same name."""

_TOTALS = ("SELECT {key}, CAST(sum(Quantity) AS BIGINT) AS total FROM invoice_lines "
           "WHERE {key} IS NOT NULL GROUP BY {key}")


def _extreme_line_sql(key: str, tie: str, side: str) -> str:
    order_key = "total DESC" if side == "best" else "total ASC"
    order_line = "Quantity DESC" if side == "best" else "Quantity ASC"
    return (
        f"SELECT '{side}' AS side, StockCode, Description, Quantity, InvoiceDate, Country "
        f"FROM invoice_lines WHERE Country IS NOT NULL AND {key} = "
        f"(SELECT {key} FROM ({_TOTALS.format(key=key)}) ORDER BY {order_key}, {key} LIMIT 1) "
        f"ORDER BY {order_line}, {tie} LIMIT 1")


_STOCK_TIE = "Description ASC NULLS LAST, InvoiceDate ASC NULLS LAST, Country ASC NULLS LAST"
_DESC_TIE = "StockCode ASC NULLS LAST, InvoiceDate ASC NULLS LAST, Country ASC NULLS LAST"

STOCK_EXTREMES_SQL = (f"SELECT * FROM ({_extreme_line_sql('StockCode', _STOCK_TIE, 'best')}) "
                      f"UNION ALL SELECT * FROM ({_extreme_line_sql('StockCode', _STOCK_TIE, 'worst')})")

DESCRIPTION_EXTREMES_SQL = (
    f"SELECT * FROM ({_extreme_line_sql('Description', _DESC_TIE, 'best')}) "
    f"UNION ALL SELECT * FROM ({_extreme_line_sql('Description', _DESC_TIE, 'worst')})")

BEST_SELLER_PEAK_LINE_SQL = (f"SELECT StockCode, Description, Quantity, InvoiceDate, Country FROM "
                             f"({_extreme_line_sql('StockCode', _STOCK_TIE, 'best')})")

WORST_SELLER_TROUGH_LINE_SQL = (f"SELECT StockCode, Description, Quantity, InvoiceDate, Country FROM "
                                f"({_extreme_line_sql('StockCode', _STOCK_TIE, 'worst')})")

EXTREME_STOCK_CODES_SQL = f"""
WITH t AS ({_TOTALS.format(key='StockCode')})
SELECT * FROM (SELECT 'best' AS side, StockCode, total AS sum_qty FROM t
               ORDER BY total DESC, StockCode LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst' AS side, StockCode, total AS sum_qty FROM t
               ORDER BY total ASC, StockCode LIMIT 1)
"""

QUANTITY_BY_DESCRIPTION_SQL = """
SELECT Description, CAST(sum(Quantity) AS BIGINT) AS maks FROM invoice_lines
GROUP BY Description ORDER BY maks DESC
"""

QUANTITY_BY_STOCK_CODE_SQL = """
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS maks FROM invoice_lines
GROUP BY StockCode ORDER BY maks DESC
"""

LINES_BY_COUNTRY_SQL = """
SELECT Country, count(StockCode) AS coun FROM invoice_lines GROUP BY Country
"""

ITEM_QUANTITY_LEVELS_SQL = """
SELECT StockCode, Description, max(Quantity) AS maks FROM invoice_lines
GROUP BY StockCode, Description, Quantity ORDER BY maks DESC
"""

INVOICE_CLEAN_SQL = r"""
SELECT InvoiceNo, StockCode,
       regexp_replace(replace(replace(replace(Description, '.', ''), '"', ''), ',', ''),
                      '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS Description,
       Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       coalesce(regexp_matches(StockCode, '^[0-9]'), false) AS is_product
FROM invoice_lines
"""

INVOICE_DEDUP_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
       Country, count(*) AS n_copies
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
"""

CANCELLED_INVOICE_LINES_SQL = """
WITH g AS (
  SELECT StockCode,
         count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS n_cancel_lines,
         CAST(-sum(Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS BIGINT) AS cancelled_qty,
         CAST(coalesce(sum(Quantity) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')
                                             AND Quantity > 0), 0) AS BIGINT) AS sold_qty
  FROM invoice_lines GROUP BY StockCode)
SELECT StockCode, n_cancel_lines, cancelled_qty, sold_qty,
       CAST(cancelled_qty AS DOUBLE) / CAST(nullif(sold_qty, 0) AS DOUBLE) AS cancel_rate
FROM g WHERE n_cancel_lines > 0
"""

COUNTRY_REVENUE_SQL = """
SELECT Country, sum(Quantity * UnitPrice) AS revenue, count(DISTINCT InvoiceNo) AS n_invoices,
       count(DISTINCT CustomerID) AS n_customers
FROM invoice_lines GROUP BY Country
"""

MONTHLY_INVOICE_REVENUE_SQL = """
WITH d AS (SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts FROM invoice_lines)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
       sum(Quantity * UnitPrice) AS revenue, count(*) AS n_lines,
       count(DISTINCT InvoiceNo) AS n_invoices,
       sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN Quantity * UnitPrice ELSE 0.0 END)
         AS cancelled_revenue
FROM d WHERE ts IS NOT NULL GROUP BY 1
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = """
WITH d AS (SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts,
                  starts_with(InvoiceNo, 'C') AS cancel FROM invoice_lines)
SELECT CustomerID,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT cancel) AS n_invoices,
       sum(Quantity * UnitPrice) AS total_spent,
       min(ts) FILTER (WHERE NOT cancel) AS first_purchase,
       max(ts) FILTER (WHERE NOT cancel) AS last_purchase
FROM d WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT CustomerID AS c,
                  date_trunc('month', try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS m
           FROM invoice_lines WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')),
f AS (SELECT c, min(m) AS cohort FROM p WHERE m IS NOT NULL GROUP BY c),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INT) AS months_later,
       count(*) AS n_active, any_value(cohort_size) AS cohort_size,
       count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM p JOIN f USING (c) JOIN s USING (cohort) WHERE m IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_COMPANIONS_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
           WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND regexp_matches(StockCode, '^[0-9]')),
t AS (SELECT x.StockCode, y.StockCode AS companion, count(*) AS n_together
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY n_together DESC, companion) AS INT) AS rank FROM t)
SELECT r.StockCode, rank, companion, n_together, n_together / n.n AS share
FROM r JOIN (SELECT StockCode, count(*) AS n FROM b GROUP BY 1) n ON n.StockCode = r.StockCode WHERE rank <= 5
"""

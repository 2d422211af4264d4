"""Invoice CSV ingest: typed invoice rows from raw CSV lines.

The lines of each file, in line order, form one CSV file: comma separated, fields
optionally quoted with ``"``, a doubled quote inside quotes standing for one.  Line 1 of
every file is the header and empty lines are skipped.  A line is malformed when its quoting
is broken, it does not have exactly eight fields, ``Quantity`` is not an integer or
``UnitPrice`` is not a decimal number.  An empty unquoted field is NULL, quoted text loses
its quotes and all other text is kept exactly, outer spaces included.

Lines never hold a line break, so each is parsed on its own with built-in expressions and
the work spreads over all tasks.  A quoted field left open at the end of a line counts as
malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.plans.retail import INVOICE_COLUMNS

# Declared schema of an invoice CSV file.
INVOICE_SCHEMA = ("InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, "
                  "InvoiceDate STRING, UnitPrice DOUBLE, CustomerID STRING, Country STRING")

# Possessive repeats keep the matcher's stack flat on fields and lines of any length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_WELL_FORMED = rf"^(?:,(?:{_FIELD}))++$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def _field_value(raw: Column) -> Column:
    """Unquote a quoted field; an empty unquoted field is NULL; anything else is kept."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(quoted, inner).when(raw == "", F.lit(None)).otherwise(raw)


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Every data line (not a header, not empty) with ``ok`` and its typed fields."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    line = F.concat(F.lit(","), F.col("line"))  # so that every field follows a comma
    raw = F.regexp_extract_all(line, F.lit(f",({_FIELD})"), F.lit(1))
    staged = data.select("file_name", "line_no", line.rlike(_WELL_FORMED).alias("_shape"),
                         F.transform(raw, _field_value).alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(len(INVOICE_COLUMNS))]
    qty_ok = f[3].rlike(_INTEGER) & f[3].try_cast("int").isNotNull()
    price_ok = f[5].rlike(_DECIMAL)
    ok = F.coalesce(F.col("_shape") & (F.size("_f") == len(INVOICE_COLUMNS)) & qty_ok & price_ok,
                    F.lit(False))
    typed = [f[0], f[1], f[2], f[3].try_cast("int"), f[4], f[5].try_cast("double"), f[6], f[7]]
    return staged.select("file_name", "line_no", ok.alias("ok"),
                         *[c.alias(name) for c, name in zip(typed, INVOICE_COLUMNS)])


def valid_invoice_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).drop("ok")


def malformed_count(parsed: DataFrame) -> Column:
    """Aggregate expression counting malformed lines (for ``DataFrame.observe``)."""
    return F.count(F.when(~F.col("ok"), F.lit(1))).alias("malformed_lines")


def file_quality(lines: DataFrame) -> DataFrame:
    """Per CSV file: data lines (not header, not empty), rows parsed, malformed lines
    dropped and empty lines skipped."""
    parsed = parse_invoice_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("n_rows"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_malformed"))
    empty = (lines.where((F.col("line_no") != 1) & (F.col("line") == ""))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_empty")))
    files = lines.select("file_name").distinct()
    return (files.join(parsed, "file_name", "left").join(empty, "file_name", "left")
            .select("file_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_data_lines", "n_rows", "n_malformed", "n_empty")]))

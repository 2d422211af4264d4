"""Invoice CSV ingest against an independent line tokenizer, plus hand-written lines."""

from __future__ import annotations

import re

import duckdb
import pytest

from larkspur.plans.invoice_csv import parse_invoice_lines
from larkspur.jobs.retail import invoice_csv_ingest
from larkspur.plans import invoice_csv

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")


def tokenize(line):
    """Split one CSV line, keeping quoted-empty apart from unquoted-empty; None if broken."""
    fields, i = [], 0
    while True:
        if i < len(line) and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= len(line):
                    return None
                if line[j] == '"':
                    if j + 1 < len(line) and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j < len(line) and line[j] != ",":
                return None
            i = j
        else:
            j = line.find(",", i)
            j = len(line) if j < 0 else j
            value = line[i:j]
            if '"' in value:
                return None
            fields.append(value or None)
            i = j
        if i >= len(line):
            return fields
        i += 1
        if i == len(line):
            fields.append(None)
            return fields


def expected_rows(folder):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/invoice_csv.parquet'").fetchall()
    out = {}
    for name, no, line in rows:
        if no == 1 or line == "":
            continue
        f = tokenize(line)
        if f is None or len(f) != 8:
            continue
        if f[3] is None or not _INT.match(f[3]) or not -2**31 <= int(f[3]) < 2**31:
            continue
        if f[5] is None or not _DEC.match(f[5]):
            continue
        out[(name, no)] = (f[0], f[1], f[2], int(f[3]), f[4], float(f[5]), f[6], f[7])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_tokenizer(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r[0], r[1]): tuple(r[2:]) for r in invoice_csv_ingest(spark, folder).collect()}
    assert got == expected_rows(folder)


def test_hand_written_lines(spark):
    # Made-up CSV lines for the test, one per malformation.
    lines = [
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
        '1,A,"MUG, ""BIG""",2,1/1/2022 1:00,1.5,,UK',
        "2,A, spaced ,3,1/1/2022 1:00,2,1000324.0, UK ",
        "3,A,TRUNC,4",
        "4,A,TOO,MANY,5,1/1/2022 1:00,1.0,,UK",
        "5,A,X,12x,1/1/2022 1:00,1.0,,UK",
        "6,A,X,3.5,1/1/2022 1:00,1.0,,UK",
        "7,A,X,1,1/1/2022 1:00,N/A,,UK",
        "",
        '8,A,"",1,1/1/2022 1:00,.5,,UK',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name STRING, line_no BIGINT, line STRING")
    parsed = invoice_csv.parse_invoice_lines(df)
    good = {r["line_no"]: tuple(r)[2:] for r in invoice_csv.valid_invoice_rows(parsed).collect()}
    assert good == {
        2: ("1", "A", 'MUG, "BIG"', 2, "1/1/2022 1:00", 1.5, None, "UK"),
        3: ("2", "A", " spaced ", 3, "1/1/2022 1:00", 2.0, "1000324.0", " UK "),
        10: ("8", "A", "", 1, "1/1/2022 1:00", 0.5, None, "UK"),
    }
    assert parsed.agg(invoice_csv.malformed_count(parsed)).collect()[0][0] == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_quality_counts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lines = duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/invoice_csv.parquet'").fetchall()
    good = expected_rows(folder)
    expected = {}
    for name, no, line in lines:
        entry = expected.setdefault(name, [0, 0, 0, 0])
        if no == 1:
            continue
        if line == "":
            entry[3] += 1
            continue
        entry[0] += 1
        if (name, no) in good:
            entry[1] += 1
        else:
            entry[2] += 1
    got = {r["file_name"]: list(r)[1:] for r in
           invoice_csv.file_quality(spark.read.parquet(f"{folder}/invoice_csv.parquet")).collect()}
    assert got == expected


def test_long_fields_and_lines_parse(spark):
    long = "x" * 100_000
    lines = [f'1,a,"{long}",2,d,1.5,c,UK', '1,a,"' + '""' * 50_000 + '",2,d,1.5,c,UK', "," * 100_000,
             ',a,b,2,d,1.5,c,']
    df = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_invoice_lines(df).collect()}
    assert [got[i]["ok"] for i in (2, 3, 4, 5)] == [True, True, False, True]
    assert got[2]["Description"] == long and got[3]["Description"] == '"' * 50_000
    assert got[5]["InvoiceNo"] is None and got[5]["Country"] is None

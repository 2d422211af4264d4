"""Loan reports: equality with reference SQL, and edge cases of dates, terms and NULLs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import loans as jobs
from larkspur.plans import loans, loans_sql
from tests.helpers import assert_matches_sql

NAMES = ["quarterly_loan_volume", "state_loan_volume", "grade_totals", "grade_averages",
         "payoff_vs_term", "income_by_last_payment_year", "credit_history_extremes",
         "late_loans_by_grade", "employment_lengths", "bad_loans_by_state",
         "bad_loans_by_employment", "high_income_bad_by_ownership", "bad_loan_income_share",
         "loan_snapshot_dedup", "loan_bad_rate_by_vintage", "loan_loss_curves"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    sql = getattr(loans_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, sql)


SCHEMA = ("loan_id BIGINT, loan_amnt INT, term STRING, int_rate DOUBLE, grade STRING, "
          "emp_length STRING, home_ownership STRING, annual_inc DECIMAL(12,2), issue_d DATE, "
          "loan_status STRING, purpose STRING, addr_state STRING, earliest_cr_line DATE, "
          "last_pymnt_d DATE")


def loan(i, issue, cr=None, last=None, status="Charged Off", inc="100.00", grade="A",
         term=" 36 months", state="CA", home="RENT", emp="1 year"):
    return (i, 1000, term, 10.0, grade, emp, home, Decimal(inc) if inc else None, issue, status,
            "car", state, cr, last)


def test_credit_gaps_truncate_toward_zero(spark):
    d = dt.date
    rows = [loan(1, d(2015, 1, 1), cr=d(2014, 1, 2)),    # 364 days
            loan(2, d(2015, 1, 1), cr=d(2015, 1, 31)),   # -30 days
            loan(3, d(2015, 1, 1), cr=d(2014, 1, 1)),    # 365 days
            loan(4, d(2015, 1, 1), cr=None)]
    out = {r["side"]: tuple(r)[1:] for r in
           loans.credit_history_extremes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"longest": (2014, 2015, 1, 12), "shortest": (2015, 2015, 0, -1)}


def test_quarters_and_year_filter(spark):
    d = dt.date
    rows = [loan(1, d(2008, 12, 1)), loan(2, d(2009, 3, 1)), loan(3, d(2009, 4, 1)),
            loan(4, d(2009, 12, 1))]
    out = [tuple(r) for r in loans.quarterly_volume(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert out == [(1, 2009, 1000), (2, 2009, 1000), (4, 2009, 1000)]


def test_null_group_counts_zero(spark):
    d = dt.date
    rows = [loan(1, d(2015, 1, 1), grade=None), loan(2, d(2015, 1, 1), grade=None),
            loan(3, d(2015, 1, 1), grade="B")]
    out = {r["grade"]: r["grade_count"] for r in
           loans.grade_totals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {None: 0, "B": 1}


def test_term_months_and_payment_months(spark):
    d = dt.date
    rows = [loan(1, d(2015, 1, 1), last=d(2015, 1, 30), status="Fully Paid", term=" 36 months"),
            loan(2, d(2015, 1, 1), last=d(2015, 1, 31), status="Fully Paid", term="x6 months"),
            loan(3, d(2015, 1, 1), last=None, status="Fully Paid", term="60 months")]
    out = {r["term"]: (r["dist_pymnt_month"], r["month_limit_term"]) for r in
           loans.payoff_vs_term(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {" 36 months": (0, 36), "x6 months": (1, None), "60 months": (None, 60)}


def test_income_equal_to_mean_is_not_above(spark):
    d = dt.date
    rows = [loan(1, d(2015, 1, 1), inc="100.00"), loan(2, d(2015, 1, 1), inc="300.00"),
            loan(3, d(2015, 1, 1), inc="200.00", home="OWN"), loan(4, d(2015, 1, 1), inc=None),
            loan(5, d(2015, 1, 1), inc="300.00", status="Current")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r["home_ownership"]: r["total_home_ownership"]
           for r in loans.high_income_bad_by_ownership(df).collect()}
    assert out == {"RENT": 1}
    share = loans.bad_loan_income_share(df).collect()
    assert [(r["home_ownership"], float(r["annual_inc"]), r["pct_ann_inc"]) for r in share] == \
        [("RENT", 300.0, 100.0)]


def test_approx_quantiles_within_rank_error(spark, sf001):
    book = spark.read.parquet(f"{sf001}/loan_accounts.parquet")
    got = {r["grade"]: r for r in loans.approx_amount_quantiles(book).collect()}
    amounts = {}
    for r in book.select("grade", "loan_amnt").collect():
        amounts.setdefault(r["grade"], []).append(r["loan_amnt"])
    for grade, values in amounts.items():
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[grade][name]
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_risk_model_auc(spark, data_dir, scratch):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from larkspur.plans import risk
    book = spark.read.parquet(f"{data_dir}/sf0.1/loan_accounts.parquet")
    model = risk.train_risk_model(book, f"{scratch}/model")
    scored = risk.score_loans(model, book)
    labels = risk.labelled_loans(book).where(risk.is_holdout()).select("loan_id", "label")
    joined = scored.join(labels, "loan_id")
    assert joined.count() >= 1000
    assert joined.where((F.col("p_bad") < 0) | (F.col("p_bad") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_bad", labelCol="label").evaluate(joined)
    assert auc >= 0.66

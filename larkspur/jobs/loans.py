"""Loan-book jobs over the ``loan_accounts`` table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.jobs.common import save_and_read, table_dir
from larkspur.plans import loans, risk
from larkspur.session import new_work_dir
from larkspur.sources.catalog import save_mart
from larkspur.sources.tables import read_table


def _loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_accounts")


def quarterly_loan_volume(spark: SparkSession, folder: str) -> DataFrame:
    return loans.quarterly_volume(_loans(spark, folder))


def state_loan_volume(spark: SparkSession, folder: str) -> DataFrame:
    return loans.state_volume(_loans(spark, folder))


def grade_totals(spark: SparkSession, folder: str) -> DataFrame:
    return loans.grade_totals(_loans(spark, folder))


def grade_averages(spark: SparkSession, folder: str) -> DataFrame:
    return loans.grade_averages(_loans(spark, folder))


def payoff_vs_term(spark: SparkSession, folder: str) -> DataFrame:
    return loans.payoff_vs_term(_loans(spark, folder))


def income_by_last_payment_year(spark: SparkSession, folder: str) -> DataFrame:
    return loans.income_by_last_payment_year(_loans(spark, folder))


def credit_history_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return loans.credit_history_extremes(_loans(spark, folder))


def late_loans_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    return loans.late_by_grade(_loans(spark, folder))


def employment_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return loans.employment_lengths(_loans(spark, folder))


def bad_loans_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return loans.bad_by_state(_loans(spark, folder))


def bad_loans_by_employment(spark: SparkSession, folder: str) -> DataFrame:
    return loans.bad_by_employment(_loans(spark, folder))


def high_income_bad_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    return loans.high_income_bad_by_ownership(_loans(spark, folder))


def bad_loan_income_share(spark: SparkSession, folder: str) -> DataFrame:
    return loans.bad_loan_income_share(_loans(spark, folder))


def loan_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one row per loan with its number of copies."""
    return save_and_read(spark, loans.loan_snapshot_dedup(_loans(spark, folder)),
                         "loan_snapshot_dedup")


def loan_bad_rate_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    return loans.bad_rate_by_vintage(_loans(spark, folder))


def loan_loss_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each issue year's lending had been charged off by each age of its loans."""
    return loans.loss_curves(_loans(spark, folder))


def approx_loan_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return loans.approx_amount_quantiles(_loans(spark, folder))


def loan_default_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the risk model on the training loans, save it, and score the held-out loans with
    the saved model."""
    book = _loans(spark, folder)
    model = risk.train_risk_model(book, new_work_dir(spark, "risk_model"))
    return risk.score_loans(model, book)


# Every loan report, saved by :func:`loan_reports_refresh` under its own name.
LOAN_REPORTS = {
    "quarterly_loan_volume": loans.quarterly_volume,
    "state_loan_volume": loans.state_volume,
    "grade_totals": loans.grade_totals,
    "grade_averages": loans.grade_averages,
    "payoff_vs_term": loans.payoff_vs_term,
    "income_by_last_payment_year": loans.income_by_last_payment_year,
    "credit_history_extremes": loans.credit_history_extremes,
    "late_loans_by_grade": loans.late_by_grade,
    "employment_lengths": loans.employment_lengths,
    "bad_loans_by_state": loans.bad_by_state,
    "bad_loans_by_employment": loans.bad_by_employment,
    "high_income_bad_by_ownership": loans.high_income_bad_by_ownership,
    "bad_loan_income_share": loans.bad_loan_income_share,
    "loan_bad_rate_by_vintage": loans.bad_rate_by_vintage,
    "approx_loan_amount_quantiles": loans.approx_amount_quantiles,
    "loan_loss_curves": loans.loss_curves,
}


def loan_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run every loan report over the loan book and overwrite each as its own table.

    Each report scans the loan book's Parquet files for just the columns it needs; the
    source is already durable, so no intermediate copy is written.  Returns one row per
    report: its name, the table's location and its row count, read back from the tables."""
    book = _loans(spark, folder)
    summaries = []
    for name, report in LOAN_REPORTS.items():
        path = table_dir(spark, f"loan_reports/{name}")
        save_mart(report(book), path)
        summaries.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(name).alias("report"), F.lit(path).alias("path"),
                                 "n_rows"))
    return reduce(DataFrame.unionByName, summaries)

"""Loan-book reports: volume, grade, income, credit history and delinquency.

Every row counts (a loan listed twice counts twice) unless a report says otherwise.  Counts
of a group column skip NULLs, so a NULL group reports 0.  Year filters are written as date
ranges on ``issue_d`` so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import day_gap, truncating_div

# Loan statuses that make up the report groups.
GOOD_STATUSES = ("Fully Paid", "Current")
LATE_STATUSES = ("Late (16-30 days)", "Late (31-120 days)")
BAD_STATUSES = LATE_STATUSES + ("Charged Off",)

LOAN_COLUMNS = ["loan_id", "loan_amnt", "term", "int_rate", "grade", "emp_length",
                "home_ownership", "annual_inc", "issue_d", "loan_status", "purpose",
                "addr_state", "earliest_cr_line", "last_pymnt_d"]


def with_status(loans: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return loans.where(F.col("loan_status").isin(*statuses))


def issued_in(loans: DataFrame, year: int | None = None, after: int | None = None) -> DataFrame:
    """Loans issued in ``year``, or in a year later than ``after``, as a date-range filter."""
    issue = F.col("issue_d")
    if year is not None:
        loans = loans.where((issue >= F.lit(f"{year}-01-01").cast("date"))
                            & (issue < F.lit(f"{year + 1}-01-01").cast("date")))
    if after is not None:
        loans = loans.where(issue >= F.lit(f"{after + 1}-01-01").cast("date"))
    return loans


def year_of(col: str) -> Column:
    return F.year(F.col(col)).cast("int")


def above_average(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the mean of its non-NULL values in ``df``.

    The mean is an uncorrelated scalar subquery: Spark evaluates it once, as its own job,
    and no row reaches the driver."""
    mean = df.agg(F.avg(col)).scalar()
    return df.where(F.col(col) > mean)


def bad_loans(loans: DataFrame) -> DataFrame:
    return with_status(loans, BAD_STATUSES)


def high_income_bad_loans(loans: DataFrame) -> DataFrame:
    return above_average(bad_loans(loans), "annual_inc")


# --- volume ----------------------------------------------------------------------------

def quarterly_volume(loans: DataFrame, after: int = 2008) -> DataFrame:
    """``quartal, q_year, total_amnt`` for loans issued after ``after``."""
    return (issued_in(loans, after=after)
            .groupBy(F.quarter("issue_d").cast("int").alias("quartal"),
                     year_of("issue_d").alias("q_year"))
            .agg(F.sum("loan_amnt").alias("total_amnt"))
            .orderBy("q_year", "quartal"))


def state_volume(loans: DataFrame, year: int = 2015) -> DataFrame:
    """``sum_cust_state`` (a count), ``addr_state, total_amnt, l_year``, smallest volume
    first."""
    return (issued_in(loans, year=year).groupBy("addr_state")
            .agg(F.count("addr_state").alias("sum_cust_state"),
                 F.sum("loan_amnt").alias("total_amnt"))
            .select("sum_cust_state", "addr_state", "total_amnt",
                    F.lit(year).cast("int").alias("l_year"))
            .orderBy(F.col("total_amnt").asc_nulls_last(), F.col("addr_state").asc_nulls_last()))


def grade_totals(loans: DataFrame) -> DataFrame:
    return (loans.groupBy(year_of("issue_d").alias("l_year"), "grade")
            .agg(F.count("grade").alias("grade_count"), F.sum("loan_amnt").alias("total_amnt")))


def grade_averages(loans: DataFrame) -> DataFrame:
    """As :func:`grade_totals`, but ``total_amnt`` is the mean amount."""
    return (loans.groupBy(year_of("issue_d").alias("l_year"), "grade")
            .agg(F.count("grade").alias("grade_count"),
                 F.avg("loan_amnt").cast("double").alias("total_amnt")))


# --- payments and income -------------------------------------------------------------------

def term_months(term: Column) -> Column:
    """Term length from the first two characters of the trimmed term, NULL unless digits."""
    head = F.substring(F.trim(term), 1, 2)
    return F.when(head.rlike(r"^[0-9]{2}$"), head.cast("int"))


def payoff_vs_term(loans: DataFrame) -> DataFrame:
    """Fully paid loans per ``(issue_d, term, last_pymnt_d)``: months to the last payment
    against the term, with the average income."""
    paid = with_status(loans, ("Fully Paid",))
    grouped = paid.groupBy("issue_d", "term", "last_pymnt_d").agg(
        F.avg("annual_inc").cast("double").alias("avg_ann_inc"))
    return (grouped.select(
        "issue_d", "term", "last_pymnt_d", "avg_ann_inc",
        year_of("issue_d").alias("l_year"),
        year_of("last_pymnt_d").alias("last_pymnt_year"),
        truncating_div(day_gap(F.col("issue_d"), F.col("last_pymnt_d")), 30)
        .alias("dist_pymnt_month"),
        term_months(F.col("term")).alias("month_limit_term"))
        .orderBy(F.col("l_year").asc_nulls_last(), "issue_d", "term", "last_pymnt_d"))


def income_by_last_payment_year(loans: DataFrame) -> DataFrame:
    return (with_status(loans, GOOD_STATUSES)
            .groupBy(year_of("last_pymnt_d").alias("last_pymnt_year"))
            .agg(F.avg("annual_inc").cast("double").alias("avg_ann_inc"))
            .select("avg_ann_inc", "last_pymnt_year")
            .orderBy(F.col("last_pymnt_year").asc_nulls_last()))


# --- credit history ---------------------------------------------------------------------------

def credit_history_extremes(loans: DataFrame) -> DataFrame:
    """The charged-off loans with the longest and the shortest gap from the first credit
    line to issue; ties go to the earlier credit-line year, then issue year, then loan id."""
    charged = (with_status(loans, ("Charged Off",))
               .where(F.col("issue_d").isNotNull() & F.col("earliest_cr_line").isNotNull())
               .select("loan_id", year_of("earliest_cr_line").alias("early_cr_year"),
                       year_of("issue_d").alias("l_year"),
                       day_gap(F.col("earliest_cr_line"), F.col("issue_d")).alias("gap")))
    row = F.struct("early_cr_year", "l_year", "gap")
    tie = [F.col("early_cr_year"), F.col("l_year"), F.col("loan_id")]
    picked = charged.agg(F.min_by(row, F.struct(-F.col("gap"), *tie)).alias("longest"),
                         F.min_by(row, F.struct(F.col("gap"), *tie)).alias("shortest"))
    sides = F.array(F.struct(F.lit("longest").alias("side"), F.col("longest").alias("r")),
                    F.struct(F.lit("shortest").alias("side"), F.col("shortest").alias("r")))
    return (picked.select(F.inline(sides)).where(F.col("r").isNotNull())
            .select("side", F.col("r.early_cr_year").alias("early_cr_year"),
                    F.col("r.l_year").alias("l_year"),
                    truncating_div(F.col("r.gap"), 365).alias("dist_cr_year"),
                    truncating_div(F.col("r.gap"), 30).alias("dist_cr_month")))


# --- delinquency ------------------------------------------------------------------------

def late_by_grade(loans: DataFrame, year: int = 2015) -> DataFrame:
    return (issued_in(with_status(loans, LATE_STATUSES), year=year).groupBy("grade")
            .agg(F.count("grade").alias("cnt_grade"),
                 F.avg("loan_amnt").cast("double").alias("avg_loan_amnt"),
                 F.sum("loan_amnt").alias("total_amnt"))
            .select(F.lit(year).cast("int").alias("l_year"), "grade", "cnt_grade",
                    "avg_loan_amnt", "total_amnt"))


def employment_lengths(loans: DataFrame) -> DataFrame:
    return loans.select("emp_length").distinct()


def bad_by_state(loans: DataFrame) -> DataFrame:
    return (bad_loans(loans).groupBy("addr_state")
            .agg(F.count("addr_state").alias("con_state"))
            .orderBy(F.col("con_state").desc(), F.col("addr_state").asc_nulls_last()))


def bad_by_employment(loans: DataFrame) -> DataFrame:
    return bad_loans(loans).groupBy("emp_length").agg(
        F.count("emp_length").alias("count_emp_length"))


def high_income_bad_by_ownership(loans: DataFrame) -> DataFrame:
    return high_income_bad_loans(loans).groupBy("home_ownership").agg(
        F.count("home_ownership").alias("total_home_ownership"))


def bad_loan_income_share(loans: DataFrame) -> DataFrame:
    """Distinct incomes of high-income bad loans per home-ownership status, each with the
    status group's mean income and its percentage of the group's income sum.

    The per-group totals are an aggregate joined back on the group key (small, so adaptive
    execution broadcasts it); a window partitioned by the handful of ownership values would
    put each whole group into one task."""
    pairs = high_income_bad_loans(loans).select("home_ownership", "annual_inc").distinct()
    totals = pairs.groupBy("home_ownership").agg(
        F.avg("annual_inc").cast("double").alias("avg_ann_inc"),
        F.sum("annual_inc").cast("double").alias("_sum"))
    return (pairs.join(totals, on="home_ownership", how="inner")
            .select("home_ownership", "annual_inc", "avg_ann_inc",
                    (F.try_divide(F.col("annual_inc").cast("double"), F.col("_sum"))
                     * F.lit(100.0)).alias("pct_ann_inc")))


# --- snapshot hygiene and risk ------------------------------------------------------------

def loan_snapshot_dedup(loans: DataFrame) -> DataFrame:
    """One row per loan (its rows are identical) with the number of rows it had."""
    return loans.groupBy(*LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def bad_rate_by_vintage(loans: DataFrame) -> DataFrame:
    """Share of bad loans per issue year and grade, each loan counted once.

    Distinct loan ids are counted inside the aggregation (Spark expands it into a
    two-level aggregate), so no separate de-duplication shuffle is needed."""
    bad = F.col("loan_status").isin(*BAD_STATUSES)
    return (loans.where(F.col("grade").isNotNull())
            .groupBy(year_of("issue_d").alias("l_year"), "grade")
            .agg(F.countDistinct("loan_id").alias("n_loans"),
                 F.countDistinct(F.when(bad, F.col("loan_id"))).alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n_loans")))


def approx_amount_quantiles(loans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of ``loan_amnt`` per grade from a quantile sketch: each value is taken from
    the group, with rank error at most ``1/accuracy`` of the group size."""
    q = F.percentile_approx("loan_amnt", [0.25, 0.5, 0.75], accuracy)
    return loans.groupBy("grade").agg(q.alias("q")).select(
        "grade", F.col("q")[0].cast("int").alias("p25"), F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"))


def loss_curves(loans: DataFrame) -> DataFrame:
    """Per issue year and age in whole 30-day months at which loans were charged off: the amount
    lost up to that age and its share of all that was lent in the year, each loan counted once.

    The running sums go over one row per year and age, never over loans."""
    lost = F.col("loan_status") == "Charged Off"
    age = F.greatest(F.coalesce(F.floor(F.datediff("last_pymnt_d", "issue_d") / 30), F.lit(0)), F.lit(0))
    by_age = (loans.select("loan_id", "loan_amnt", year_of("issue_d").alias("l_year"),
                           F.when(lost, age.cast("int")).alias("months_on_book"))
              .dropDuplicates(["loan_id"]).groupBy("l_year", "months_on_book")
              .agg(F.sum("loan_amnt").alias("amount")))
    year = Window.partitionBy("l_year")
    lost_so_far = F.sum(F.when(F.col("months_on_book").isNotNull(), F.col("amount"))).over(
        year.orderBy("months_on_book"))
    return (by_age.select("l_year", "months_on_book", lost_so_far.alias("lost_amnt"),
                          F.sum("amount").over(year).alias("lent"))
            .where(F.col("months_on_book").isNotNull())
            .select("l_year", "months_on_book", "lost_amnt",
                    (F.col("lost_amnt") / F.col("lent")).alias("loss_rate")))

"""Reference SQL for the loan reports, written for DuckDB over the raw ``loan_accounts``
table.  Tests run each statement and compare it with the DataFrame plan of the same name."""

_BAD = "('Late (16-30 days)', 'Late (31-120 days)', 'Charged Off')"

QUARTERLY_LOAN_VOLUME_SQL = """
SELECT CAST(quarter(issue_d) AS INT) AS quartal, CAST(year(issue_d) AS INT) AS q_year,
       CAST(sum(loan_amnt) AS BIGINT) AS total_amnt
FROM loan_accounts WHERE year(issue_d) > 2008 GROUP BY 1, 2 ORDER BY q_year, quartal
"""

STATE_LOAN_VOLUME_SQL = """
SELECT count(addr_state) AS sum_cust_state, addr_state, CAST(sum(loan_amnt) AS BIGINT) AS total_amnt,
       2015 AS l_year
FROM loan_accounts WHERE year(issue_d) = 2015 GROUP BY addr_state ORDER BY total_amnt
"""

GRADE_TOTALS_SQL = """
SELECT CAST(year(issue_d) AS INT) AS l_year, grade, count(grade) AS grade_count,
       CAST(sum(loan_amnt) AS BIGINT) AS total_amnt
FROM loan_accounts GROUP BY 1, 2
"""

GRADE_AVERAGES_SQL = """
SELECT CAST(year(issue_d) AS INT) AS l_year, grade, count(grade) AS grade_count,
       avg(loan_amnt) AS total_amnt
FROM loan_accounts GROUP BY 1, 2
"""

PAYOFF_VS_TERM_SQL = r"""
SELECT issue_d, term, last_pymnt_d, CAST(avg(annual_inc) AS DOUBLE) AS avg_ann_inc,
       CAST(year(issue_d) AS INT) AS l_year, CAST(year(last_pymnt_d) AS INT) AS last_pymnt_year,
       CAST((last_pymnt_d - issue_d) // 30 AS INT) AS dist_pymnt_month,
       CASE WHEN regexp_matches(left(trim(term), 2), '^[0-9]{2}$')
            THEN CAST(left(trim(term), 2) AS INT) END AS month_limit_term
FROM loan_accounts WHERE loan_status = 'Fully Paid'
GROUP BY issue_d, term, last_pymnt_d ORDER BY l_year
"""

INCOME_BY_LAST_PAYMENT_YEAR_SQL = """
SELECT CAST(avg(annual_inc) AS DOUBLE) AS avg_ann_inc, CAST(year(last_pymnt_d) AS INT) AS last_pymnt_year
FROM loan_accounts WHERE loan_status IN ('Fully Paid', 'Current')
GROUP BY 2 ORDER BY last_pymnt_year NULLS LAST
"""

CREDIT_HISTORY_EXTREMES_SQL = """
WITH c AS (
  SELECT loan_id, CAST(year(earliest_cr_line) AS INT) AS early_cr_year,
         CAST(year(issue_d) AS INT) AS l_year, (issue_d - earliest_cr_line) AS gap
  FROM loan_accounts
  WHERE loan_status = 'Charged Off' AND issue_d IS NOT NULL AND earliest_cr_line IS NOT NULL)
SELECT * FROM (SELECT 'longest' AS side, early_cr_year, l_year, CAST(gap // 365 AS INT) AS dist_cr_year,
                      CAST(gap // 30 AS INT) AS dist_cr_month
               FROM c ORDER BY gap DESC, early_cr_year, l_year, loan_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'shortest' AS side, early_cr_year, l_year, CAST(gap // 365 AS INT),
                      CAST(gap // 30 AS INT)
               FROM c ORDER BY gap ASC, early_cr_year, l_year, loan_id LIMIT 1)
"""

LATE_LOANS_BY_GRADE_SQL = """
SELECT 2015 AS l_year, grade, count(grade) AS cnt_grade, avg(loan_amnt) AS avg_loan_amnt,
       CAST(sum(loan_amnt) AS BIGINT) AS total_amnt
FROM loan_accounts
WHERE year(issue_d) = 2015 AND loan_status IN ('Late (16-30 days)', 'Late (31-120 days)')
GROUP BY grade
"""

EMPLOYMENT_LENGTHS_SQL = "SELECT DISTINCT emp_length FROM loan_accounts"

BAD_LOANS_BY_STATE_SQL = f"""
SELECT addr_state, count(addr_state) AS con_state FROM loan_accounts
WHERE loan_status IN {_BAD} GROUP BY addr_state ORDER BY con_state DESC
"""

BAD_LOANS_BY_EMPLOYMENT_SQL = f"""
SELECT emp_length, count(emp_length) AS count_emp_length FROM loan_accounts
WHERE loan_status IN {_BAD} GROUP BY emp_length
"""

HIGH_INCOME_BAD_BY_OWNERSHIP_SQL = f"""
SELECT home_ownership, count(home_ownership) AS total_home_ownership FROM loan_accounts
WHERE loan_status IN {_BAD}
  AND annual_inc > (SELECT avg(annual_inc) FROM loan_accounts WHERE loan_status IN {_BAD})
GROUP BY home_ownership
"""

BAD_LOAN_INCOME_SHARE_SQL = f"""
WITH p AS (
  SELECT DISTINCT home_ownership, annual_inc FROM loan_accounts
  WHERE loan_status IN {_BAD}
    AND annual_inc > (SELECT avg(annual_inc) FROM loan_accounts WHERE loan_status IN {_BAD}))
SELECT home_ownership, annual_inc,
       CAST(avg(annual_inc) OVER (PARTITION BY home_ownership) AS DOUBLE) AS avg_ann_inc,
       CAST(annual_inc AS DOUBLE) / CAST(sum(annual_inc) OVER (PARTITION BY home_ownership) AS DOUBLE)
         * 100 AS pct_ann_inc
FROM p
"""

LOAN_SNAPSHOT_DEDUP_SQL = """
SELECT loan_id, loan_amnt, term, int_rate, grade, emp_length, home_ownership, annual_inc,
       issue_d, loan_status, purpose, addr_state, earliest_cr_line, last_pymnt_d,
       count(*) AS n_copies
FROM loan_accounts
GROUP BY ALL
"""

LOAN_BAD_RATE_BY_VINTAGE_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM loan_accounts)
SELECT CAST(year(issue_d) AS INT) AS l_year, grade, count(*) AS n_loans,
       count(*) FILTER (WHERE loan_status IN {_BAD}) AS n_bad,
       (count(*) FILTER (WHERE loan_status IN {_BAD}))::DOUBLE / count(*) AS bad_rate
FROM l WHERE grade IS NOT NULL GROUP BY 1, 2
"""

LOAN_LOSS_CURVES_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_accounts),
d AS (SELECT CAST(year(issue_d) AS INT) AS l_year, loan_amnt, loan_status = 'Charged Off' AS lost,
             greatest(coalesce((last_pymnt_d - issue_d) // 30, 0), 0) AS age FROM l),
a AS (SELECT DISTINCT l_year, CAST(age AS INT) AS months_on_book FROM d WHERE lost)
SELECT a.l_year, months_on_book,
       CAST(sum(loan_amnt) FILTER (WHERE lost AND age <= months_on_book) AS BIGINT) AS lost_amnt,
       (sum(loan_amnt) FILTER (WHERE lost AND age <= months_on_book))::DOUBLE / sum(loan_amnt) AS loss_rate
FROM a JOIN d USING (l_year) GROUP BY 1, 2
"""

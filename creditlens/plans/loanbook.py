"""Loan-book jobs over the bank loan and repayment files.

`loan_book_bundle` builds the eight loan-book tables for one product and date
range; the other `run_*` functions are its parts (and more) over the whole file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import cleaning as cl
from creditlens.operators import loans as ln
from creditlens.operators.reshape import long_form
from creditlens.plans.quality import exact_ratio_sql as _ratio
from creditlens.session import materialize
from creditlens.sources.tables import read_table

# Report date of the bank files, and the reporting month of the monthly report.
AS_OF = dt.date(2019, 8, 1)
REPORT_MONTH = "2019-07"
BUNDLE_PRODUCT = "P001"
BUNDLE_START = dt.date(2019, 1, 1)
BUNDLE_END = dt.date(2019, 6, 30)


def _loans(spark, root) -> DataFrame:
    return read_table(spark, root, "bank_loans")


def _repayments(spark, root) -> DataFrame:
    return read_table(spark, root, "bank_repayments")


def _detail(spark, root) -> DataFrame:
    return ln.loan_repayment_detail(_loans(spark, root), _repayments(spark, root), AS_OF)


def loan_book_bundle(loans: DataFrame, repayments: DataFrame, product: str, start, end,
                     as_of) -> dict[str, DataFrame]:
    """The eight loan-book tables for one product and inclusive date range."""
    l_ = ln.extract_loans(loans, product, start, end)
    r_ = ln.extract_repayments(repayments, product, start, end)
    # Five of the tables read the detail: it is computed once and saved.
    detail = materialize(ln.loan_repayment_detail(l_, r_, as_of), "loan-detail")
    return {
        "disbursements": ln.monthly_disbursements(l_),
        "repayments": ln.monthly_repayments(r_),
        "balance": ln.monthly_balance(l_, r_),
        "interest": ln.monthly_interest(r_),
        "detail": detail,
        "term_distribution": ln.repayment_term_distribution(detail),
        "overdue": ln.overdue_detail(detail),
        "compensation": ln.compensation_detail(detail),
    }


def run_loan_book_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The eight tables of product P001 for the first half of 2019 as one long table.

    Columns: report, key, measure and value; see `long_form`.
    """
    return long_form(loan_book_bundle(_loans(spark, root), _repayments(spark, root), BUNDLE_PRODUCT, BUNDLE_START,
                                      BUNDLE_END, BUNDLE_END), keys=("bin_lo", "bin_hi"))


def run_extract_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Notes of product P001 lent in the first half of 2019, with month keys."""
    return ln.extract_loans(_loans(spark, root), BUNDLE_PRODUCT, BUNDLE_START, BUNDLE_END).select(
        "due_no", "id_no", "loan_amount", "loan_date", "due_date", "month")


def run_monthly_disbursements(spark: SparkSession, root: str) -> DataFrame:
    """Per loan month and in total: amount, distinct borrowers, notes, mean note (2 dp)."""
    return ln.monthly_disbursements(_loans(spark, root))


def run_monthly_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Per repayment month and in total: principal, borrowers, payments, mean payment (2 dp)."""
    return ln.monthly_repayments(_repayments(spark, root))


def run_monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding principal at each month end: cumulative lent minus cumulative repaid."""
    return ln.monthly_balance(_loans(spark, root), _repayments(spark, root))


def run_monthly_interest(spark: SparkSession, root: str) -> DataFrame:
    """Normal interest per repayment month and its running total (penalties excluded)."""
    return ln.monthly_interest(_repayments(spark, root))


def run_loan_repayment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each loan with each of its repayments: days to repay, contract days and overdue days."""
    return _detail(spark, root)


def run_repayment_term_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers, notes and principal per band of days to repay (left-closed bins)."""
    return ln.repayment_term_distribution(_detail(spark, root))


def run_overdue_detail(spark: SparkSession, root: str) -> DataFrame:
    """Rows overdue at the report date: late payments and unpaid notes past due."""
    return ln.overdue_detail(_detail(spark, root))


def run_compensation_detail(spark: SparkSession, root: str) -> DataFrame:
    """Repayments made by the guarantor, with their loan details."""
    return ln.compensation_detail(_detail(spark, root))


def run_overdue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Overdue principal, rows and borrowers by due month, with a total row."""
    return ln.overdue_by_month(ln.overdue_detail(_detail(spark, root)))


def run_compensation_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Compensation principal, payments and borrowers by repayment month, with a total row."""
    return ln.compensation_by_month(ln.compensation_detail(_detail(spark, root)))


def run_borrower_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Borrower x month (long form): lent, notes, principal repaid and payments; 0 when absent."""
    return ln.borrower_month_matrix(_loans(spark, root), _repayments(spark, root))


def run_borrower_term_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower: mean, sample std, max and min of days to repay (2 dp)."""
    return ln.borrower_term_stats(_detail(spark, root))


def run_term_stats_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers per right-closed band of each repayment-term statistic."""
    return ln.term_stats_distribution(ln.borrower_term_stats(_detail(spark, root)))


def run_loan_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per note and payment date: paid that day, cumulative paid and remaining balance."""
    return ln.loan_running_balance(_loans(spark, root), _repayments(spark, root))


def run_delinquency_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Arrears bucket of each ledger row: pre-payment balance in its 30-day overdue band."""
    loans = _loans(spark, root)
    return ln.delinquency_ageing(ln.loan_running_balance(loans, _repayments(spark, root)), loans, AS_OF)


def run_repayment_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Loan month x repayment month principal, with each loan month's lent and unpaid amounts."""
    return ln.repayment_cohorts(_detail(spark, root), _loans(spark, root))


def run_borrower_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower: principal by loan month and repayment month, and lent per loan month."""
    return ln.borrower_cohorts(_detail(spark, root), _loans(spark, root))


def run_loan_book_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: borrowers, lent, mean per borrower, repaid, balance, compensation figures."""
    return ln.loan_book_summary(_loans(spark, root), _repayments(spark, root))


def run_loan_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower: mean, sample std, max and min days between consecutive loans (2 dp)."""
    return ln.loan_gap_stats(_loans(spark, root))


def run_annualized_borrowing(spark: SparkSession, root: str) -> DataFrame:
    """Loan count and amount since as_of - period, scaled to one year (x 365 / period)."""
    return ln.annualized_borrowing(_loans(spark, root), AS_OF, 730)


def run_new_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers whose first loan falls in `month` (yyyy-MM), with their loans that month."""
    return ln.new_borrowers(_loans(spark, root), REPORT_MONTH)


def run_loan_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Overdue and outstanding principal of each loan month as it ages, up to July 2019."""
    return ln.loan_vintages(_loans(spark, root), _repayments(spark, root), dt.date(2019, 7, 31))


def run_month_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """The credit business in total, in the reporting month, and of that month's new borrowers."""
    whitelist = cl.active_whitelist(read_table(spark, root, "credit_grants"))
    return ln.month_business_summary(whitelist, _loans(spark, root), _repayments(spark, root), REPORT_MONTH)


def run_notes_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product: mean note amount, mean contract term in days, and notes."""
    return ln.notes_by_product(_loans(spark, root))



def run_borrower_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding balance per borrower and month against the borrower's active credit limit."""
    return ln.borrower_utilisation(_loans(spark, root), _repayments(spark, root),
                                   cl.active_whitelist(read_table(spark, root, "credit_grants")))

# ------------------------------------------------------- reference SQL ----
# DuckDB statements of what each job returns, over views named after the tables.


_REP = "rep AS (SELECT DISTINCT * FROM bank_repayments)"
_DETAIL = f"""{_REP},
detail AS (
  SELECT l.due_no, l.id_no, l.loan_amount, l.loan_date, l.due_date, r.jnl_no, r.repay_date, r.capital, r.repay_source,
         datediff('day', l.loan_date, r.repay_date)::INT AS days_to_repay,
         datediff('day', l.loan_date, l.due_date)::INT AS contract_days,
         (CASE WHEN r.jnl_no IS NOT NULL THEN datediff('day', l.due_date, r.repay_date)
               ELSE datediff('day', l.due_date, DATE '2019-08-01') - 1 END)::INT AS overdue_days
  FROM bank_loans l LEFT JOIN rep r ON l.due_no = r.due_no)"""


def _edges_sql(values: str, closed: str = "left") -> str:
    """Bin dimension (lo, hi) from an ordered edge list; the last bin is open (hi null)."""
    return f"(SELECT e AS lo, lead(e) OVER (ORDER BY e) AS hi FROM (SELECT unnest({values})::DOUBLE AS e))"


def _in_bin(v: str, closed: str) -> str:
    if closed == "left":
        return f"{v} >= b.lo AND ({v} < b.hi OR b.hi IS NULL)"
    return f"{v} > b.lo AND ({v} <= b.hi OR b.hi IS NULL)"


def _month_total(source: str, month_expr: str, measures: str, extra: str = "") -> str:
    return f"""
SELECT {month_expr} AS month, {measures} FROM {source} GROUP BY 1
UNION ALL SELECT '合计' AS month, {measures} FROM {source} {extra}"""


LOAN_REPAYMENT_DETAIL_SQL = f"WITH {_DETAIL} SELECT * FROM detail"
EXTRACT_LEDGERS_SQL = """
SELECT due_no, id_no, loan_amount, loan_date, due_date, strftime(loan_date, '%Y-%m') AS month FROM bank_loans
WHERE prod_id = 'P001' AND loan_date BETWEEN DATE '2019-01-01' AND DATE '2019-06-30'"""
_DISB = ("sum(loan_amount)::DOUBLE AS amount, count(DISTINCT id_no) AS borrowers, count(*) AS notes, "
         + _ratio("sum(loan_amount)", "count(*)", 2) + " AS mean_amount")
MONTHLY_DISBURSEMENTS_SQL = _month_total("bank_loans", "strftime(loan_date, '%Y-%m')", _DISB)
_REPAY = ("sum(capital)::DOUBLE AS amount, count(DISTINCT id_no) AS borrowers, count(*) AS payments, "
          + _ratio("sum(capital)", "count(*)", 2) + " AS mean_amount")
MONTHLY_REPAYMENTS_SQL = _month_total("(SELECT DISTINCT * FROM bank_repayments)", "strftime(repay_date, '%Y-%m')",
                                      _REPAY)
MONTHLY_BALANCE_SQL = f"""
WITH {_REP},
l AS (SELECT strftime(loan_date, '%Y-%m') AS month, sum(loan_amount) AS lent FROM bank_loans GROUP BY 1),
p AS (SELECT strftime(repay_date, '%Y-%m') AS month, sum(capital) AS repaid FROM rep GROUP BY 1),
j AS (SELECT coalesce(l.month, p.month) AS month, coalesce(lent, 0)::DOUBLE AS lent, coalesce(repaid, 0)::DOUBLE AS repaid
      FROM l FULL JOIN p ON l.month = p.month)
SELECT month, lent, repaid, sum(lent - repaid) OVER (ORDER BY month) AS balance FROM j WHERE month IS NOT NULL"""
MONTHLY_INTEREST_SQL = f"""
WITH {_REP}, m AS (SELECT strftime(repay_date, '%Y-%m') AS month, sum(normal_interest)::DOUBLE AS interest FROM rep GROUP BY 1)
SELECT month, interest, sum(interest) OVER (ORDER BY month) AS cumulative_interest FROM m WHERE month IS NOT NULL"""
_REPAY_EDGES = "list_concat(range(0, 60, 5), range(60, 120, 10), range(120, 180, 15), range(180, 390, 30), [540, 720])"
REPAYMENT_TERM_DISTRIBUTION_SQL = f"""
WITH {_DETAIL}, b AS {_edges_sql(_REPAY_EDGES)}
SELECT b.lo AS bin_lo, b.hi AS bin_hi, count(DISTINCT d.id_no) AS borrowers, count(DISTINCT d.due_no) AS notes,
       coalesce(sum(d.capital), 0)::DOUBLE AS principal
FROM b LEFT JOIN (SELECT * FROM detail WHERE days_to_repay IS NOT NULL) d ON {_in_bin('d.days_to_repay', 'left')}
GROUP BY b.lo, b.hi"""
OVERDUE_DETAIL_SQL = (f"WITH {_DETAIL} SELECT due_no, jnl_no, id_no, due_date, repay_date, capital, overdue_days "
                      "FROM detail WHERE overdue_days > 0")
COMPENSATION_DETAIL_SQL = (f"WITH {_DETAIL} SELECT due_no, jnl_no, id_no, repay_date, capital, overdue_days "
                           "FROM detail WHERE repay_source = 3")
_MS = "coalesce(sum(coalesce(capital, 0)), 0)::DOUBLE AS principal, count(*) AS rows, count(DISTINCT id_no) AS borrowers"
OVERDUE_BY_MONTH_SQL = (f"WITH {_DETAIL}, o AS (SELECT * FROM detail WHERE overdue_days > 0)"
                        + _month_total("o", "strftime(due_date, '%Y-%m')", _MS))
COMPENSATION_BY_MONTH_SQL = (f"WITH {_DETAIL}, o AS (SELECT * FROM detail WHERE repay_source = 3)"
                             + _month_total("o", "strftime(repay_date, '%Y-%m')", _MS))
BORROWER_MONTH_MATRIX_SQL = f"""
WITH {_REP},
l AS (SELECT id_no, strftime(loan_date, '%Y-%m') AS month, sum(loan_amount) AS lent, count(DISTINCT due_no) AS notes
      FROM bank_loans GROUP BY 1, 2),
p AS (SELECT id_no, strftime(repay_date, '%Y-%m') AS month, sum(capital) AS repaid, count(*) AS payments FROM rep GROUP BY 1, 2)
SELECT coalesce(l.id_no, p.id_no) AS id_no, coalesce(l.month, p.month) AS month, coalesce(lent, 0)::DOUBLE AS lent,
       coalesce(notes, 0) AS notes, coalesce(repaid, 0)::DOUBLE AS repaid, coalesce(payments, 0) AS payments
FROM l FULL JOIN p ON l.id_no = p.id_no AND l.month = p.month"""
BORROWER_TERM_STATS_SQL = f"""
WITH {_DETAIL}
SELECT id_no, round_even(avg(days_to_repay), 2) AS mean_days, round_even(stddev_samp(days_to_repay), 2) AS std_days,
       round_even(max(days_to_repay), 2)::DOUBLE AS max_days, round_even(min(days_to_repay), 2)::DOUBLE AS min_days
FROM detail WHERE days_to_repay IS NOT NULL GROUP BY id_no"""
_TERM_EDGES = "list_concat(range(0, 100, 5), range(100, 310, 10))"
TERM_STATS_DISTRIBUTION_SQL = f"""
WITH s AS ({BORROWER_TERM_STATS_SQL}),
l AS (SELECT id_no, 'mean_days' AS statistic, mean_days AS v FROM s UNION ALL
      SELECT id_no, 'std_days', std_days FROM s UNION ALL SELECT id_no, 'max_days', max_days FROM s UNION ALL
      SELECT id_no, 'min_days', min_days FROM s),
b AS {_edges_sql(_TERM_EDGES)},
g AS (SELECT unnest(['mean_days', 'std_days', 'max_days', 'min_days']) AS statistic)
SELECT g.statistic, b.lo AS bin_lo, b.hi AS bin_hi, count(l.id_no) AS borrowers
FROM g CROSS JOIN b LEFT JOIN l ON l.statistic = g.statistic AND l.v > 0 AND {_in_bin('l.v', 'right')}
GROUP BY g.statistic, b.lo, b.hi"""
LOAN_RUNNING_BALANCE_SQL = f"""
WITH {_REP}, d AS (SELECT due_no, repay_date, sum(capital) AS paid FROM rep GROUP BY 1, 2),
j AS (SELECT l.due_no, d.repay_date, l.loan_amount, coalesce(d.paid, 0)::DOUBLE AS paid
      FROM bank_loans l LEFT JOIN d ON l.due_no = d.due_no)
SELECT due_no, repay_date, loan_amount, paid,
       sum(paid) OVER (PARTITION BY due_no ORDER BY repay_date) AS cumulative_paid,
       loan_amount::DOUBLE - sum(paid) OVER (PARTITION BY due_no ORDER BY repay_date) AS balance FROM j"""
DELINQUENCY_AGEING_SQL = f"""
WITH r AS ({LOAN_RUNNING_BALANCE_SQL}),
j AS (SELECT r.*, l.due_date,
             CASE WHEN r.repay_date IS NOT NULL THEN datediff('day', l.due_date, r.repay_date)
                  ELSE datediff('day', l.due_date, DATE '2019-08-01') - 1 END AS od
      FROM r JOIN bank_loans l ON r.due_no = l.due_no)
SELECT due_no, repay_date, od::INT AS overdue_days, CASE WHEN od > 0 THEN ceil(od / 30)::INT END AS bucket,
       balance + paid AS pre_balance, loan_amount::DOUBLE - (balance + paid) AS collected FROM j"""
REPAYMENT_COHORTS_SQL = f"""
WITH {_DETAIL},
lent AS (SELECT strftime(loan_date, '%Y-%m') AS loan_month, sum(loan_amount) AS lent FROM bank_loans GROUP BY 1),
paid AS (SELECT strftime(loan_date, '%Y-%m') AS loan_month, strftime(repay_date, '%Y-%m') AS repay_month, capital
         FROM detail WHERE repay_date IS NOT NULL),
tot AS (SELECT loan_month, sum(capital) AS total FROM paid GROUP BY 1),
rows AS (SELECT loan_month, repay_month, sum(capital) AS repaid FROM paid GROUP BY 1, 2
         UNION ALL SELECT lent.loan_month, '合计', tot.total FROM lent LEFT JOIN tot USING (loan_month))
SELECT rows.loan_month, repay_month, coalesce(repaid, 0)::DOUBLE AS repaid, lent.lent::DOUBLE AS lent,
       (lent.lent - coalesce(tot.total, 0))::DOUBLE AS unpaid
FROM rows JOIN lent USING (loan_month) LEFT JOIN tot USING (loan_month)"""
BORROWER_COHORTS_SQL = f"""
WITH {_DETAIL},
lent AS (SELECT id_no, strftime(loan_date, '%Y-%m') AS loan_month, sum(loan_amount) AS lent FROM bank_loans GROUP BY 1, 2),
cells AS (SELECT id_no, strftime(loan_date, '%Y-%m') AS loan_month, strftime(repay_date, '%Y-%m') AS repay_month,
                 sum(capital) AS repaid FROM detail WHERE repay_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT lent.id_no, lent.loan_month, cells.repay_month, coalesce(cells.repaid, 0)::DOUBLE AS repaid, lent.lent::DOUBLE AS lent
FROM lent LEFT JOIN cells ON lent.id_no = cells.id_no AND lent.loan_month = cells.loan_month"""
LOAN_BOOK_SUMMARY_SQL = f"""
WITH {_REP},
l AS (SELECT count(DISTINCT id_no) AS borrowers, sum(loan_amount) AS lent FROM bank_loans),
p AS (SELECT sum(capital) AS repaid FROM rep WHERE due_no IN (SELECT due_no FROM bank_loans)),
c AS (SELECT sum(capital) AS comp, count(DISTINCT id_no) AS comp_b FROM rep WHERE repay_source = 3)
SELECT borrowers, coalesce(lent, 0)::DOUBLE AS lent, {_ratio("coalesce(lent, 0)", "borrowers", 2)} AS mean_per_borrower,
       coalesce(repaid, 0)::DOUBLE AS repaid, (coalesce(lent, 0) - coalesce(repaid, 0))::DOUBLE AS balance,
       coalesce(comp, 0)::DOUBLE AS compensation, comp_b AS compensation_borrowers FROM l, p, c"""
LOAN_GAP_STATS_SQL = """
WITH g AS (SELECT id_no, datediff('day', lag(loan_date) OVER (PARTITION BY id_no ORDER BY loan_date), loan_date) AS gap
           FROM bank_loans)
SELECT id_no, round_even(avg(gap), 2) AS mean_gap, round_even(stddev_samp(gap), 2) AS std_gap,
       round_even(max(gap), 2)::DOUBLE AS max_gap, round_even(min(gap), 2)::DOUBLE AS min_gap
FROM g WHERE gap IS NOT NULL GROUP BY id_no"""
ANNUALIZED_BORROWING_SQL = """
SELECT id_no, count(*) / 730.0 * 365 AS annual_loans, sum(loan_amount)::DOUBLE / 730 * 365 AS annual_amount
FROM bank_loans WHERE loan_date >= DATE '2019-08-01' - INTERVAL 730 DAY GROUP BY id_no"""
NEW_BORROWERS_SQL = """
SELECT id_no, min(loan_date) AS first_loan_date,
       count(*) FILTER (WHERE loan_date >= DATE '2019-07-01' AND loan_date < DATE '2019-08-01') AS loans
FROM bank_loans GROUP BY id_no HAVING min(loan_date) >= DATE '2019-07-01' AND min(loan_date) < DATE '2019-08-01'"""
GROUP_SUMMARY_SQL = """
SELECT prod_id, avg(loan_amount)::DOUBLE AS mean_amount, avg(datediff('day', loan_date, due_date)) AS mean_term,
       count(*) AS notes FROM bank_loans GROUP BY prod_id"""

BORROWER_UTILISATION_SQL = """
WITH rep AS (SELECT DISTINCT * FROM bank_repayments),
l AS (SELECT id_no, strftime(loan_date, '%Y-%m') AS month, sum(loan_amount) AS lent FROM bank_loans GROUP BY 1, 2),
p AS (SELECT id_no, strftime(repay_date, '%Y-%m') AS month, sum(capital) AS repaid FROM rep GROUP BY 1, 2),
m AS (SELECT coalesce(l.id_no, p.id_no) AS id_no, coalesce(l.month, p.month) AS month,
             coalesce(lent, 0) AS lent, coalesce(repaid, 0) AS repaid
      FROM l FULL JOIN p ON l.id_no = p.id_no AND l.month = p.month),
b AS (SELECT *, sum(lent - repaid) OVER (PARTITION BY id_no ORDER BY month
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM m),
g AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY credit_limit DESC, audit_time DESC, id_no DESC) AS rn
      FROM credit_grants WHERE status = 0 AND sign_status = 0),
lim AS (SELECT id_no, max(credit_limit) AS credit_limit FROM g WHERE rn = 1 GROUP BY id_no)
SELECT b.id_no, month, lent::DOUBLE AS lent, repaid::DOUBLE AS repaid, balance::DOUBLE AS balance,
       lim.credit_limit::DOUBLE AS credit_limit, balance::DOUBLE / nullif(lim.credit_limit, 0)::DOUBLE AS utilisation
FROM b LEFT JOIN lim ON b.id_no = lim.id_no
"""


LOAN_VINTAGES_SQL = """
WITH rep AS (SELECT DISTINCT * FROM bank_repayments),
n AS (SELECT *, last_day((date_trunc('month', loan_date) + to_months(a::INT))::DATE) AS day, a::INT AS age_months
      FROM bank_loans, range(0, 40) AS r(a)
      WHERE last_day((date_trunc('month', loan_date) + to_months(a::INT))::DATE) <= DATE '2019-07-31'),
b AS (SELECT n.due_no, n.loan_date, n.due_date, n.age_months, n.day, n.loan_amount,
             n.loan_amount - coalesce(sum(rep.capital), 0) AS balance
      FROM n LEFT JOIN rep ON rep.due_no = n.due_no AND rep.repay_date <= n.day
      GROUP BY n.due_no, n.loan_date, n.due_date, n.age_months, n.day, n.loan_amount)
SELECT strftime(loan_date, '%Y-%m') AS loan_month, age_months, sum(loan_amount)::DOUBLE AS lent,
       sum(balance)::DOUBLE AS outstanding,
       sum(CASE WHEN due_date < day AND balance > 0 THEN balance ELSE 0 END)::DOUBLE AS overdue,
       sum(CASE WHEN due_date < day AND balance > 0 THEN balance ELSE 0 END)::DOUBLE / nullif(sum(loan_amount), 0)::DOUBLE
         AS overdue_share
FROM b GROUP BY 1, 2"""

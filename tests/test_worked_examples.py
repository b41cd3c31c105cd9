"""Hand-computed examples: one buyer's indicators, one score and decision, two loan notes.

The expected values were worked out by hand from the indicator, scorecard and loan
book definitions, independently of the code under test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens.functions.policy import Weight, load_bands, load_credit_rules
from creditlens.operators import indicators as ind
from creditlens.operators import loans as ln
from creditlens.operators import scorecard as sc

LINE_SCHEMA = ("order_id long, line_no int, company_id long, seller_id long, category string, "
               "unit_price decimal(18,2), order_num double, send_num double, receive_num double, "
               "order_time timestamp_ntz, send_time timestamp_ntz, receive_time timestamp_ntz, "
               "discount_amt decimal(18,2), coupon_amt decimal(18,2), pay_amt decimal(18,2), order_status string")

FIN, CAN = "已完成", "已取消"


def _line(order, line, day, status, cat, price, ordered, sent, received, discount, pay):
    t = dt.datetime.fromisoformat(day)
    return (order, line, 1, 9, cat, Decimal(price), float(ordered), float(sent), float(received), t, t, t,
            Decimal(discount), Decimal(0), Decimal(pay), status)


@pytest.fixture(scope="module")
def buyer_lines(spark):
    rows = [
        _line(1, 1, "2019-12-02", FIN, "x", 10, 10, 8, 8, 5, 100),
        _line(1, 2, "2019-12-02", FIN, "y", 20, 10, 10, 9, 0, 200),
        _line(2, 1, "2020-01-01", FIN, "x", 10, 30, 30, 30, 0, 300),
        _line(3, 1, "2020-01-11", CAN, "z", 10, 5, 0, 0, 0, 50),
        _line(4, 1, "2020-01-21", FIN, "x", 10, 40, 40, 40, 0, 400),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_buyer_indicators_worked_example(buyer_lines):
    row = ind.buyer_indicators(buyer_lines, dt.date(2020, 1, 31)).collect()
    assert len(row) == 1
    r = row[0].asDict()
    expected = {
        "order_count": 5, "order_cancel_count": 1, "order_finish_count": 4, "order_finish_rate": 0.8,
        "order_avg_date": 10.0, "order_cancel_amt": 50.0, "order_finish_amt": 1000.0, "prod_type_count": 2,
        "discount_count": 1, "discount_amt": 5.0, "send_gap_count": 1, "send_gap_amt": 20.0,
        "receive_gap_count": 1, "receive_gap_amt": 20.0, "week_num_orders": 1.0, "week_amt_orders": 333.33,
        "month_num_orders": 2.0, "month_amt_orders": 500.0, "num_30_orders": 2, "amt_30_orders": 700.0,
        "num_60_orders": 4, "amt_60_orders": 1000.0, "num_90_orders": 4, "amt_90_orders": 1000.0,
        "num_180_orders": 4, "amt_180_orders": 1000.0, "avg_tran_day": 25.0, "max_tran_day": 30.0,
    }
    for name, value in expected.items():
        assert r[name] == pytest.approx(value), name
    assert r["std_tran_day"] == pytest.approx(7.0711, abs=1e-4)
    assert r["first_tran_time"] == dt.datetime(2019, 12, 2)
    assert r["last_tran_time"] == dt.datetime(2020, 1, 21)


def test_trailing_window_includes_its_boundary(spark, buyer_lines):
    # 2020-01-01 is exactly 30 days before the anchor: it counts.
    r = ind.trade_indicators(buyer_lines, "company_id", dt.date(2020, 1, 31), ["trailing"]).first()
    assert r["num_30_orders"] == 2


def test_week_bucket_pairs_calendar_year_with_iso_week(spark):
    rows = [_line(1, 1, "2019-01-02", FIN, "x", 1, 1, 1, 1, 0, 10),
            _line(2, 1, "2019-12-30", FIN, "x", 1, 1, 1, 1, 0, 30)]
    r = ind.trade_indicators(spark.createDataFrame(rows, LINE_SCHEMA), "company_id", None, ["weekly"]).first()
    # Both dates fall in (2019, week 1): one active week with two lines.
    assert r["week_num_orders"] == 2.0 and r["week_amt_orders"] == 40.0


def _rules(spark):
    rows = [("DateLimit", "True|2001-08-02"), ("BuyOrderYear", "2"), ("SaleOrderYear", "2"),
            ("BuyRules", "3"), ("SaleRules", "3"), ("BuyMonthAmount", ">0"), ("SaleMonthAmount", ">0"),
            ("SaleBuyAmountRatio", "<2")]
    return load_credit_rules(spark.createDataFrame(rows, "rule_id string, rule_def string"), dt.date(2019, 8, 1))


def _bands(spark):
    # Full-width brackets and commas are part of the band syntax.
    rows = [("A", "(60,100]", Decimal(700000), "0", 1), ("B", "（45，60]", Decimal(500000), "0", 2),
            ("C", "(30,45]", Decimal(300000), "0", 3), ("D", "(15,30]", Decimal(0), "1", 4),
            ("E", "[0,15]", Decimal(0), "1", 5)]
    return load_bands(spark.createDataFrame(
        rows, "grade string, band string, ceiling decimal(18,2), result string, priority int"))


WEIGHTS = [Weight("month_amt_orders", 50.0, "max"), Weight("sale_month_amt_orders", 30.0, "max"),
           Weight("order_cancel_count", 20.0, "min")]


def test_score_grade_limit_and_decision(spark):
    ind_rows = spark.createDataFrame([(1, 500.0, 400.0, 1)],
                                     "company_id long, month_amt_orders double, sale_month_amt_orders double, "
                                     "order_cancel_count long")
    bounds = spark.createDataFrame([("month_amt_orders", 1000.0, 0.0, 500.0),
                                    ("sale_month_amt_orders", 800.0, 0.0, 400.0),
                                    ("order_cancel_count", 4.0, 0.0, 2.0)],
                                   "index_name string, max double, min double, avg double")
    names = [w.name for w in WEIGHTS]
    keys = ["company_id", "month_amt_orders", "sale_month_amt_orders"]
    normalized = sc.normalize(ind_rows, sc.bounds_row(bounds, names), WEIGHTS, keys)
    scored = sc.weighted_score(normalized, WEIGHTS, keys)
    bands = _bands(spark)
    grade, ceiling = sc.grade_by_bands(F.col("score"), bands)
    rules = _rules(spark)
    out = scored.select("*", grade.alias("grade"), ceiling.alias("ceiling")).select(
        "score", "grade", *sc.decide(F.col("grade"), F.col("month_amt_orders"), F.col("sale_month_amt_orders"),
                                     F.col("ceiling"), sc.passing_grades(bands), rules)).first()
    assert out["score"] == pytest.approx(55.0)
    assert out["grade"] == "B"
    assert out["credit_limit"] == pytest.approx(1200.0)
    assert out["decision"] == 0 and out["reason"] is None


def test_rejection_reasons_in_order(spark):
    rows = [(1, 10.0, "D", 100.0, 50.0), (2, 50.0, "B", 0.0, 50.0), (3, 50.0, "B", 100.0, 0.0),
            (4, 50.0, "B", 300.0, 100.0), (5, 50.0, None, 100.0, 100.0)]
    df = spark.createDataFrame(rows, "id long, score double, grade string, b double, s double")
    bands = _bands(spark)
    out = {r["id"]: r for r in df.select("id", *sc.decide(F.col("grade"), F.col("b"), F.col("s"),
                                                          F.lit(None).cast("decimal(18,2)"),
                                                          sc.passing_grades(bands), _rules(spark))).collect()}
    assert [out[i]["reason"] for i in range(1, 6)] == ["grade", "buy", "sale", "ratio", "grade"]
    assert all(out[i]["decision"] == 1 and out[i]["credit_limit"] == 0.0 for i in range(1, 6))


def test_a_malformed_or_missing_rule_stops_the_job_and_is_named(spark):
    rows = [("BuyRules", "three"), ("SaleBuyAmountRatio", "<=1.5"), ("DateLimit", "False|2001-08-02")]
    with pytest.raises(ValueError, match="BuyRules") as stopped:
        load_credit_rules(spark.createDataFrame(rows, "rule_id string, rule_def string"), dt.date(2019, 8, 1))
    assert "SaleRules" in str(stopped.value) and "DateLimit" not in str(stopped.value)


@pytest.fixture(scope="module")
def notes(spark):
    loans = spark.createDataFrame(
        [("N1", "B1", Decimal(1000), dt.date(2019, 1, 10), dt.date(2019, 2, 9)),
         ("N2", "B1", Decimal(500), dt.date(2019, 2, 1), dt.date(2019, 3, 3))],
        "due_no string, id_no string, loan_amount decimal(18,2), loan_date date, due_date date")
    repayments = spark.createDataFrame(
        [("N1", "B1", "P001", dt.date(2019, 1, 30), Decimal(400), 1, Decimal(4), None, "J1"),
         ("N1", "B1", "P001", dt.date(2019, 3, 16), Decimal(600), 1, Decimal(6), None, "J2"),
         # A repeated copy of the first payment must count once.
         ("N1", "B1", "P001", dt.date(2019, 1, 30), Decimal(400), 1, Decimal(4), None, "J1")],
        "due_no string, id_no string, prod_id string, repay_date date, capital decimal(18,2), repay_source int, "
        "normal_interest decimal(18,2), penalty_interest decimal(18,2), jnl_no string")
    return loans, repayments


def test_overdue_days(notes):
    loans, repayments = notes
    detail = ln.loan_repayment_detail(loans, repayments, dt.date(2019, 4, 1))
    got = sorted((r["due_no"], r["overdue_days"]) for r in detail.collect())
    assert got == [("N1", -10), ("N1", 35), ("N2", 28)]


def test_monthly_balance(notes):
    loans, repayments = notes
    got = [(r["month"], r["balance"]) for r in ln.monthly_balance(loans, repayments).orderBy("month").collect()]
    assert got == [("2019-01", 600.0), ("2019-02", 1100.0), ("2019-03", 500.0)]


def test_delinquency_buckets(notes):
    loans, repayments = notes
    ageing = ln.delinquency_ageing(ln.loan_running_balance(loans, repayments), loans, dt.date(2019, 4, 1))
    rows = {(r["due_no"], r["repay_date"]): r for r in ageing.collect()}
    n2 = rows[("N2", None)]
    assert (n2["bucket"], n2["pre_balance"]) == (1, 500.0)
    n1_last = rows[("N1", dt.date(2019, 3, 16))]
    assert (n1_last["bucket"], n1_last["pre_balance"]) == (2, 600.0)
    assert rows[("N1", dt.date(2019, 1, 30))]["bucket"] is None


def test_running_balance_ends_at_lent_minus_repaid(notes):
    loans, repayments = notes
    last = (ln.loan_running_balance(loans, repayments).where(F.col("due_no") == "N1")
              .orderBy(F.col("repay_date").desc()).first())
    assert last["balance"] == 0.0 and last["cumulative_paid"] == 1000.0

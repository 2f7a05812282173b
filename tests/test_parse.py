import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import clean_cell, parse_count, parse_date, parse_flag, parse_money, row_to_json, status_is


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_dates_accept_declared_forms_only(spark):
    values = [
        "2024-02-29", "2024-02-30", "2024/02/03", None, "2024-2-3", "2024-02-03 10:00:00",
        "2024-02-03T23:59:59.123", "0000-00-00", "not-a-date", "03/02/2024", " 2024-02-03", "2024-02-03 25:00:00",
    ]
    got = one_column(spark, values, parse_date)
    d = dt.date(2024, 2, 3)
    assert got == [dt.date(2024, 2, 29), None, None, None, d, d, d, None, None, None, None, None]


def test_money_rounds_half_up_and_rejects_formatted_text(spark):
    values = ["12.50", "1e3", "1,000", "NaN", " 99.00", "$49", "49 USD", "-25.555", "0.125", "Infinity", "1d", "abc", None]
    got = one_column(spark, values, parse_money)
    assert got == [
        Decimal("12.50"), Decimal("1000.00"), None, None, Decimal("99.00"), None, None,
        Decimal("-25.56"), Decimal("0.13"), None, None, None, None,
    ]


def test_counts_keep_fractions_and_drop_non_finite(spark):
    values = ["3", "0.5", "2.5", "1.0", "NaN", "abc", " 3", "", "1e3", "-1", "1e400", "Infinity", None]
    got = one_column(spark, values, parse_count)
    assert got == [3.0, 0.5, 2.5, 1.0, None, None, 3.0, None, 1000.0, -1.0, None, None, None]


def test_flags_are_exact_words_in_any_case(spark):
    values = ["TRUE", "False", "yes", "1", None, " true", "true", "Y"]
    assert one_column(spark, values, parse_flag) == [True, False, None, None, None, None, True, None]


def test_status_flag_is_never_null(spark):
    values = ["active", "Active", " active", "ACTIVE", None, "cancelled"]
    got = one_column(spark, values, lambda c: status_is(c, "active"))
    assert got == [True, True, False, True, False, False]


def test_null_tokens_become_null_and_other_text_stays(spark):
    values = ["NA", "N/A", "", "null", "NaN", "007", " x ", "na", "None", "nan", "<NA>"]
    got = one_column(spark, values, clean_cell)
    assert got == [None, None, None, None, None, "007", " x ", "na", None, None, None]


def test_row_payload_keeps_nulls_and_text_forms(spark):
    df = spark.createDataFrame(
        [(None, "x", dt.date(2024, 1, 2), Decimal("-25.50"), -1.0, True, 2024)],
        "a string, b string, d date, m decimal(18,2), c double, f boolean, y int",
    )
    payload = df.select(row_to_json(df)).first()[0]
    assert payload == '{"a":null,"b":"x","d":"2024-01-02","m":"-25.50","c":"-1.0","f":"true","y":"2024"}'


def test_date_before_a_line_break_is_no_date(spark):
    assert one_column(spark, ["2024-01-01", "2024-01-01\n", "2024-01-01 10:00:00\n"], parse_date) == [dt.date(2024, 1, 1), None, None]


def test_a_date_is_matched_against_its_pattern_once(spark):
    assert str(parse_date("s")).count("[0-9]{4}") == 1

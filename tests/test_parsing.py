"""Cell parsing and printing rules, one value at a time."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.functions.calendar import calendar_fields
from tallybook.functions.money import amount_as_text, plain_amount
from tallybook.functions.parsing import is_blank, parse_amount, parse_date
from tallybook.operators.messages import changes_from_messages


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1e3", "1000.0000"), (" 12 ", "12.0000"), ("-2.5", "-2.5000"), ("0.004", "0.0040"),
        ("2.67505", "2.6751"), ("", None), ("abc", None), ("$5", None), ("1,200.00", None),
        ("nan", None), ("inf", None), ("1e+16", None), ("1.2.3", None), ("−5", None), (None, None),
        ("0e50", "0.0000"), ("1e-99999999", "0.0000"), ("1e99999999", None), ("-3e-99999999999999", "0.0000"),
        ("2e99999999999999", None), ("0.00000000000000000001e20", "1.0000"), ("99999999999999e0", "99999999999999.0000"),
    ],
)
def test_parse_amount(spark, text, expected):
    start = time.monotonic()
    got = spark.createDataFrame([(text,)], "s string").select(parse_amount(F.col("s"))).first()[0]
    assert time.monotonic() - start < 30
    assert got == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-04-16 10:00:00", dt.datetime(2025, 4, 16, 10)), ("2025-04-16", dt.datetime(2025, 4, 16)),
        ("2025-04-16T10:00:00", dt.datetime(2025, 4, 16, 10)), (" 2025-04-16 ", dt.datetime(2025, 4, 16)),
        ("04/16/2025", None), ("2025-02-30 00:00:00", None), ("2025-13-01", None), ("soon", None), ("", None),
    ],
)
def test_parse_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_date(F.col("s"))).first()[0]
    assert got == expected


def test_date_texts_do_not_depend_on_the_session_zone(spark):
    # 02:30 does not exist in New York on this day.
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(2025, 7, 1, 12, 5),)], "ts timestamp_ntz")
    fields = calendar_fields(F.col("ts"))
    names = ["ts_text", "month_text", "day_text", "short_text", "long_text"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in df.select(*[fields[n] for n in names]).collect()] == [
                ("2025-03-09 02:30:00", "2025-03", "2025-03-09", "03/09", "Mar 09, 2025 at 02:30 AM"),
                ("2025-07-01 12:05:00", "2025-07", "2025-07-01", "07/01", "Jul 01, 2025 at 12:05 PM"),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_blank_is_unicode_white_space(spark):
    rows = [(None,), ("",), (" \t\n",), (" ",), ("​",), ("x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(is_blank(F.col("s"))).collect()]
    assert got == [True, True, True, True, False, False]


def test_money_texts(spark):
    rows = [(Decimal("2.675"),), (Decimal("2.5"),), (Decimal("-0.004"),), (Decimal("1500"),), (Decimal("0.004"),)]
    df = spark.createDataFrame(rows, "a decimal(18,4)")
    got = [tuple(r) for r in df.select(plain_amount(F.col("a"), 2), plain_amount(F.col("a"), 0), amount_as_text(F.col("a"))).collect()]
    assert got == [
        ("2.68", "3", "2.675"), ("2.50", "3", "2.5"), ("0.00", "0", "-0.004"),
        ("1500.00", "1500", "1500.0"), ("0.00", "0", "0.004"),
    ]


def test_prefix_commands(spark):
    # Chat lines are made up for the test.
    msgs = [
        (1, "a", "!expense 12.5 lunch with team"), (2, "a", "!income 5 tip"), (3, "a", "!expense 5"),
        (4, "a", "!expense 12,50 Market run"), (5, "a", " !expense 5 x"), (6, "a", "!Expense 5 x"),
        (7, "a", '!category 42 "Eating out" extra'), (8, "a", "!category 4295004148 Groceries now"),
        (9, "a", '!category 42 "unclosed'), (10, "a", "!category x Food"), (11, "a", "!expense\t1e3  rent \n"),
    ]
    df = spark.createDataFrame([(s, u, t, dt.datetime(2025, 1, 1)) for s, u, t in msgs], "seq bigint, user_id string, text string, ts timestamp_ntz")
    got = {r.seq: (r.op, r.entry_id, r.amount, r.description, r.category, r.txn_type) for r in changes_from_messages(df).collect()}
    assert got == {
        1: ("append", None, Decimal("12.5000"), "lunch with team", "Uncategorized", "Expense"),
        2: ("append", None, Decimal("5.0000"), "tip", "Uncategorized", "Income"),
        7: ("set_category", 42, None, None, "Eating out", None),
        8: ("set_category", 4295004148, None, None, "Groceries", None),
        11: ("append", None, Decimal("1000.0000"), "rent", "Uncategorized", "Expense"),
    }

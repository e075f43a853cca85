"""A hand-made ledger whose reports were worked out by hand.

The users, amounts and times are made up for the tests; each row covers one
edge of the report rules (period borders, ties, unknown types, undated rows,
negative amounts).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallybook.schema import LEDGER_SCHEMA

AS_OF = "2025-04-16 12:00:00"


def _t(s):
    return None if s is None else dt.datetime.fromisoformat(s)


ROWS = [
    (1, "u1", "40.00", "Old lunch", "Food", "Expense", "2024-04-17 12:00:00"),
    (2, "u1", "100.00", "Power bill", "Utilities", "Expense", "2025-03-31 23:59:59"),
    (3, "u1", "1500.00", "April pay", "Salary", "Income", "2025-04-01 00:00:00"),
    (4, "u1", "15.99", "Lunch", "Food", "Expense", "2025-04-14 00:00:00"),
    (5, "u2", "50.00", "N/A", "Uncategorized", "Expense", "2025-04-15 09:00:00"),
    (6, "u2", "50.00", "Birthday", "Gifts", "Income", "2025-04-15 09:00:00"),
    (7, "u1", "24.01", "Dinner", "Food", "Expense", "2025-04-16 10:00:00"),
    (8, "u3", "9.50", "Bus", "Transportation", "Expense", "2025-04-16 11:00:00"),
    (9, "u1", "200.00", "To savings", "Other", "Transfer", "2025-04-16 11:30:00"),
    (10, "u1", "10.00", "Cinema", "Entertainment", "Expense", "2025-04-19 20:00:00"),
    (11, "u1", "5.00", "Snack", "food", "Expense", None),
    (12, "u4", "30.00", "Shoes", "Clothes", "Expense", "2025-02-28 08:00:00"),
    (13, "u3", "-2.50", "Refund", "Other", "Expense", "2025-04-13 23:59:59"),
]


def small_ledger(spark):
    rows = [(i, u, Decimal(a), d, c, t, _t(ts)) for i, u, a, d, c, t, ts in ROWS]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)

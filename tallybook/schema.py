"""Table schemas and the fixed vocabularies of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

ENTRY_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("command", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

LEDGER_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)
CHANGE_COLUMNS = [f.name for f in LEDGER_CHANGES_SCHEMA.fields]

CATEGORY_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

UNDO_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

CHAT_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

SEARCH_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("term", T.StringType()),
    ]
)

SHEET_CELLS = [
    "cell_user",
    "cell_amount",
    "cell_description",
    "cell_category",
    "cell_type",
    "cell_date",
]
SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SHEET_CELLS]
)

# The spreadsheet's header line: the six column names, in column order.
SHEET_HEADER = ("User", "Amount", "Description", "Category", "Type", "Date")

# The categories offered before any are recorded, in the order the bot lists them.
DEFAULT_CATEGORIES = (
    "Food",
    "Transportation",
    "Utilities",
    "Entertainment",
    "Shopping",
    "Salary",
    "Gifts",
    "Other",
)

# Defaults for missing values in typed ledgers.
UNCATEGORIZED = "Uncategorized"
EXPENSE = "Expense"
INCOME = "Income"
NO_DESCRIPTION = "N/A"
# Slash commands give income this category when none is named.
INCOME_CATEGORY = "Salary"

# The four entry commands, slash and prefix forms.
EXPENSE_COMMANDS = ("/expense", "!expense")
INCOME_COMMANDS = ("/income", "!income")
SLASH_COMMANDS = ("/expense", "/income")

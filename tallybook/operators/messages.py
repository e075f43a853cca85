"""Prefix commands in raw chat text: '!expense', '!income' and '!category'.

Syntax, exact case with no leading space, arguments split on white space:

* ``!expense <amount> <description...>`` and ``!income <amount> <description...>``;
  the amount is a plain or scientific decimal, the description the rest of
  the text, trimmed and not empty;
* ``!category <entry_id> <category>``, the category one word or a
  double-quoted phrase; further text is ignored.

Anything else, an unclosed quote included, is chatter and yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.parsing import parse_amount, strip_space
from tallybook.operators.entries import max_entry_id, number_new_entries
from tallybook.operators.replay import apply_edits, with_appends
from tallybook.schema import EXPENSE, INCOME, UNCATEGORIZED

ENTRY_COMMAND = r"(?sU)\A!(expense|income)\s+(\S+)(.*)\z"
CATEGORY_COMMAND = r'(?sU)\A!category\s+([+-]?[0-9]+)\s+(?:"([^"]*)"|([^\s"]\S*))'

CHANGE_ROW = ["seq", "user_id", "op", "entry_id", "amount", "description", "category", "txn_type", "ts"]


def changes_from_messages(messages: DataFrame) -> DataFrame:
    """Change rows ('append' or 'set_category') for each valid command message.

    Appends carry no entry id yet; it is issued when they are applied.
    """
    text = F.col("text")
    is_entry = text.rlike(ENTRY_COMMAND)
    kind = F.regexp_extract(text, ENTRY_COMMAND, 1)
    amount = parse_amount(F.regexp_extract(text, ENTRY_COMMAND, 2))
    description = strip_space(F.regexp_extract(text, ENTRY_COMMAND, 3))
    entries = messages.where(is_entry).select(
        "seq",
        "user_id",
        F.lit("append").alias("op"),
        F.lit(None).cast("bigint").alias("entry_id"),
        amount.alias("amount"),
        description.alias("description"),
        F.lit(UNCATEGORIZED).alias("category"),
        F.when(kind == "expense", F.lit(EXPENSE)).otherwise(F.lit(INCOME)).alias("txn_type"),
        "ts",
    ).where(F.col("amount").isNotNull() & (F.length("description") > 0))

    is_edit = text.rlike(CATEGORY_COMMAND)
    target = F.regexp_extract(text, CATEGORY_COMMAND, 1).try_cast("bigint")
    quoted = F.regexp_extract(text, CATEGORY_COMMAND, 2)
    word = F.regexp_extract(text, CATEGORY_COMMAND, 3)
    starts_quoted = F.regexp_extract(text, r'(?sU)\A!category\s+[+-]?[0-9]+\s+(")', 1) == '"'
    edits = messages.where(is_edit).select(
        "seq",
        "user_id",
        F.lit("set_category").alias("op"),
        target.alias("entry_id"),
        F.lit(None).cast("decimal(18,4)").alias("amount"),
        F.lit(None).cast("string").alias("description"),
        F.when(starts_quoted, quoted).otherwise(word).alias("category"),
        F.lit(None).cast("string").alias("txn_type"),
        "ts",
    ).where(F.col("entry_id").isNotNull())
    return entries.unionByName(edits).select(*CHANGE_ROW)


def command_failures(messages: DataFrame) -> DataFrame:
    """Commands without effect, and the first reason that applies: seq, user_id, ts, text, name, reason.

    Reasons are 'leading_space', 'unknown_command' (case counts),
    'missing_argument', 'bad_number' and 'open_quote'. Whether the entry of a
    category command exists is not looked at.
    """
    text, name = F.col("text"), F.col("name")
    number = F.regexp_extract(text, r"(?U)\A!\S+\s+(\S+)", 1)
    entry_id = F.when(number.rlike(r"\A[+-]?[0-9]+\z"), number.try_cast("bigint"))
    reason = (
        F.when(text.rlike(r"(?U)\A\s"), "leading_space")
        .when(name.isin("balance", "help"), None)
        .when(~name.isin("expense", "income", "category"), "unknown_command")
        .when(~text.rlike(r"(?U)\A!\S+\s+\S+\s+\S"), "missing_argument")
        .when(F.when(name == "category", entry_id.isNull()).otherwise(parse_amount(number).isNull()), "bad_number")
        .when((name == "category") & text.rlike(r'(?U)\A!\S+\s+\S+\s+"[^"]*\z'), "open_quote")
    )
    commands = messages.where(text.rlike(r"(?U)\A\s*!")).withColumn("name", F.regexp_extract(text, r"(?U)\A\s*!(\S*)", 1))
    return commands.select("seq", "user_id", "ts", "text", "name", reason.alias("reason")).where("reason is not null")


def message_ingest(ledger: DataFrame, messages: DataFrame, issued: Column | None = None) -> DataFrame:
    """The ledger after applying the prefix commands found in ``messages``.

    New entries get ids after the highest ``issued`` (by default the ledger's), in message order; each
    category edit applies if its entry exists when the edit arrives.
    """
    changes = changes_from_messages(messages)
    appends = number_new_entries(
        changes.where(F.col("op") == "append").drop("entry_id"), max_entry_id(ledger) if issued is None else issued
    )
    # Messages undo nothing and their entries have new ids, so every entry stays.
    return apply_edits(with_appends(ledger, appends), changes)

"""Jobs that write the bot's replies for all users at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import replies as R
from tallybook.operators.reports import category_cube
from tallybook.plans.common import DEFAULT_AS_OF, entries_of, in_period
from tallybook.session import fresh_folder
from tallybook.sources.tables import ledger, read_table


def reply_cache(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write every user's /total replies and /chart captions, laid out by user, and return them."""
    path = fresh_folder(spark, "replies")
    R.write_reply_cache(R.reply_cache(category_cube(ledger(spark, folder), as_of)), path)
    return spark.read.parquet(path).drop("buckets", "bucket")


def balance_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The answer to every !balance message of the chat log."""
    return R.balance_replies(read_table(spark, folder, "chat_messages"), ledger(spark, folder))


def summary_replies(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    """The /summary message of every user and period, or of the ``user`` and ``period`` asked for.

    A user is named exactly; a period may be given as in the chat, in any case.
    """
    return in_period(R.summary_replies(category_cube(entries_of(spark, folder, user), as_of)), period)

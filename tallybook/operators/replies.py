"""The texts that the bot sends: totals, balances, summaries and chart captions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.calendar import PERIODS
from tallybook.functions.money import amount_or_zero, plain_amount, type_or_expense, zero
from tallybook.functions.text import report_title, type_noun
from tallybook.operators.joins import look_up
from tallybook.operators.reports import cube_by_period
from tallybook.schema import EXPENSE, INCOME

PERIOD_WORDS = {"all": "all time", "month": "this month", "week": "this week"}
TOTALS = (EXPENSE, INCOME, "All")
CHARTS = ("expense_by_category", "income_by_category", "income_vs_expense", "balance_over_time")
BALANCE_COMMAND = r"(?U)\A!balance(?!\S)"
BALANCE_PERIOD = r"(?U)\A!balance\s+(\S+)"


def period_words(period: Column) -> Column:
    """How a period is called in a reply."""
    words = F.lit(None).cast("string")
    for key, text in PERIOD_WORDS.items():
        words = F.when(period == key, text).otherwise(words)
    return words


def dollars(amount: Column) -> Column:
    return F.concat(F.lit("$"), plain_amount(amount, 2))


def _every_period(users: DataFrame) -> DataFrame:
    return users.select("user_id").distinct().select("user_id", F.explode(F.array(*map(F.lit, PERIODS))).alias("period"))


def reply_cache(cube: DataFrame) -> DataFrame:
    """Replies to /total and captions of charts: user_id, period, command, option, reply.

    Takes the category cube. Every user has all replies for every period.
    """
    amounts = []
    for kind in TOTALS:
        member = F.lit(True) if kind == "All" else F.col("txn_type") == kind
        amounts += [F.sum(F.when(member, F.col("amount"))).alias(f"amount_{kind}")]
    sums = cube_by_period(cube).groupBy("user_id", "period").agg(*amounts)
    words = period_words(F.col("period"))
    replies = []
    for kind in TOTALS:
        amount, noun = F.col(f"amount_{kind}"), type_noun(F.lit(kind))
        none = F.concat(F.lit("No "), noun, F.lit(" found for "), words, F.lit("."))
        text = F.concat(F.lit("Total "), noun, F.lit(" for "), words, F.lit(": "), dollars(amount))
        replies.append(("total", kind, F.when(amount.isNull(), none).otherwise(text)))
    for kind in CHARTS:
        none = F.concat(F.lit("No data available for "), words, F.lit("."))
        text = F.concat(F.lit("**"), report_title(F.lit(kind)), F.lit(" for "), report_title(words), F.lit("**"))
        replies.append(("chart", kind, F.when(F.col("amount_All").isNull(), none).otherwise(text)))
    rows = F.array(*[F.struct(F.lit(c).alias("command"), F.lit(o).alias("option"), r.alias("reply")) for c, o, r in replies])
    return _every_period(cube).join(sums, ["user_id", "period"], "left").select("user_id", "period", F.inline(rows))


def write_reply_cache(replies: DataFrame, path: str, users_per_bucket: int = 10_000) -> None:
    """Store replies in folders by a hash of the user, so that one user's are found without a scan."""
    users = replies.agg(F.approx_count_distinct("user_id")).first()[0]
    buckets = max(1, users // users_per_bucket)
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    keyed = replies.withColumn("buckets", F.lit(buckets).cast("bigint")).withColumn("bucket", bucket)
    keyed.repartition("bucket").write.mode("errorifexists").partitionBy("buckets", "bucket").parquet(path)


def cached_replies(cache: DataFrame, user: str) -> DataFrame:
    """One user's replies from a stored cache; only that user's folder is read."""
    place = F.col("bucket") == F.pmod(F.xxhash64(F.lit(user)), F.col("buckets"))
    return cache.filter(place & (F.col("user_id") == user)).drop("buckets", "bucket")


def _sums_by_date(ledger: DataFrame) -> DataFrame:
    """Income and expense per user, for all time and every month and ISO week number: (user_id, period, part)."""
    kind, amount = type_or_expense("txn_type"), amount_or_zero("amount")
    sums = [F.sum(F.when(kind == t, amount).otherwise(zero())).alias(c) for t, c in ((INCOME, "income"), (EXPENSE, "expense"))]
    monthly = ledger.groupBy("user_id", F.trunc("ts", "month").alias("month"), F.weekofyear("ts").alias("week")).agg(*sums)
    parts = [F.struct(F.lit(p).alias("period"), _part(p, F.col("month"), F.col("week")).alias("part")) for p in PERIODS]
    long = monthly.select("user_id", F.inline(F.array(*parts)), "income", "expense").filter("part is not null")
    return long.groupBy("user_id", "period", "part").agg(F.sum("income").alias("income"), F.sum("expense").alias("expense"))


def _part(period: Column | str, month: Column, week: Column) -> Column:
    period = F.lit(period) if isinstance(period, str) else period
    return F.when(period == "month", month.cast("string")).when(period == "week", week.cast("string")).otherwise("")


def balance_replies(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Answer every !balance message for its sender and period: seq, user_id, period, reply.

    Month and week are those of the message. Entries are summed per user and
    month or week once, so messages never meet entries.
    """
    word = F.lower(F.regexp_extract("text", BALANCE_PERIOD, 1))
    period = F.when(word.isin("month", "week"), word).otherwise("all")
    part = _part(F.col("period"), F.trunc("ts", "month"), F.weekofyear("ts"))
    asked = messages.filter(F.col("text").rlike(BALANCE_COMMAND)).select("seq", "user_id", "ts", period.alias("period"))
    asked = asked.select("seq", "user_id", "period", F.coalesce(part, F.lit("undated")).alias("part"))
    known = look_up(asked, ledger.select("user_id").distinct().withColumn("known", F.lit(True)), ["user_id"])
    found = look_up(known, _sums_by_date(ledger), ["user_id", "period", "part"])

    income, expense = (F.coalesce(c, zero()) for c in ("income", "expense"))
    lines = [
        F.concat(F.lit("**Balance Summary for "), period_words(F.col("period")), F.lit(":**")),
        F.concat(F.lit("Total Income: "), dollars(income)),
        F.concat(F.lit("Total Expenses: "), dollars(expense)),
        F.concat(F.lit("**Net Balance: "), dollars(income - expense), F.lit("**")),
    ]
    entries = ledger.limit(1).agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    reply = (
        F.when(entries == 0, "No transactions found.")
        .when(F.col("known").isNull(), "You have no recorded transactions.")
        .otherwise(F.concat_ws("\n", *lines))
    )
    return found.select("seq", "user_id", "period", reply.alias("reply"))


def summary_replies(cube: DataFrame) -> DataFrame:
    """The /summary message of every user and period: user_id, period, reply. Takes the category cube."""
    line = F.struct((-F.col("amount")).alias("order"), "category", "amount")
    of = [F.collect_list(F.when(F.col("txn_type") == t, line)).alias(t) for t in (INCOME, EXPENSE)]
    grouped = cube_by_period(cube).groupBy("user_id", "period").agg(*of)
    sums = {t: F.aggregate(t, zero().cast("decimal(38,4)"), lambda acc, x: (acc + x["amount"]).cast("decimal(38,4)")) for t in (INCOME, EXPENSE)}

    def block(kind: str, title: str, name: str) -> Column:
        shown = F.transform(F.array_sort(kind), lambda x: F.concat(x["category"], F.lit(": "), dollars(x["amount"])))
        total = F.concat(F.lit(f"**Total {name}: "), dollars(sums[kind]), F.lit("**"))
        some = F.concat(F.array(F.lit(f"**{title}:**")), shown, F.array(total, F.lit("")))
        return F.when(F.size(kind) > 0, some).otherwise(F.array(F.lit(f"**{title}:** None recorded"), F.lit("")))

    net = sums[INCOME] - sums[EXPENSE]
    # Marks behind the net: a check mark, a cross and scales.
    mark = F.when(net > 0, "✅").when(net < 0, "❌").otherwise("⚖️")
    words = period_words(F.col("period"))
    head = F.array(F.concat(F.lit("**Financial Summary for "), words, F.lit(":**")), F.lit(""))
    last = F.array(F.concat(F.lit("**⚖️ Net Balance: "), dollars(net), F.lit("** "), mark))
    lines = F.concat(head, block(INCOME, "\U0001f4b0 Income", "Income"), block(EXPENSE, "\U0001f4b8 Expenses", "Expenses"), last)
    none = F.concat(F.lit("No transactions found for "), words, F.lit("."))
    joined = _every_period(cube).join(grouped, ["user_id", "period"], "left")
    return joined.select("user_id", "period", F.when(F.col(INCOME).isNull(), none).otherwise(F.array_join(lines, "\n")).alias("reply"))

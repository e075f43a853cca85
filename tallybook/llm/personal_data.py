"""Personal data in texts: known formats, and identifiers learned from context.

E-mail addresses, IP addresses, card and phone numbers are found by format.
They then serve as seeds, and so do long random keys: the two words before a
seed form a lexical pattern, and so does one word with an equals sign or colon.
Patterns and identifier-like tokens make up a graph. Confidence flows along
it in a few rounds (a pattern is as good as the tokens it precedes, a token as
good as its best pattern), and tokens behind confident patterns become seeds for
the next round, so that they lead to further patterns. Tokens behind confident patterns are reported as
``id``, although no format describes them. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.common import let, stored

# Possessive forms and look-behinds match what the plain patterns match, but in linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<![0-9A-Za-z-])(?:[0-9a-f]{32,}+|[A-Za-z]{0,4}[0-9][0-9A-Za-z-]{5,}+)"
RANDOM_KEY = r"^(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Za-z]{32,}$"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = ["email", "ip", "card", "phone"]
MIN_SEEDS = 3  # distinct seeds behind a pattern before it counts
CONFIDENT = 0.75
ROUNDS = 3

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _accepts(kind: int, value: Column) -> Column:
    if kind == 1:
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == 2:
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == 3:
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All accepted matches of a pattern with their code point positions."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))

    def place(found: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def add(acc: Column, x: Column) -> Column:
            start = acc["at"] + x["gap"]
            end = start + F.length(x["value"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.aggregate(pairs, empty, add, lambda acc: F.filter(acc["spans"], lambda s: _accepts(kind, s["value"])))

    return let(matches, lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(SPANS)))


def _contexts(text: Column, start: Column) -> Column:
    """What stands before a position on its line, in lower case: two words, and one with the = or : behind it."""
    before = F.lower(F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40))))
    two = F.regexp_extract(before, r"([^\s0-9]+ [^\s0-9]+)[ =:\"']*$", 1)
    one = F.regexp_extract(before, r"([^\s0-9=:\"']+[\"']? ?[=:]) ?[\"']?$", 1)
    return F.array_remove(F.array(two, one), "")


def _tagged(docs: DataFrame) -> DataFrame:
    """One row per document: row key, base spans and other identifier-like tokens, with contexts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digits = text.rlike("[0-9]{2}")
    none = F.array().cast(SPANS)
    base = F.concat(
        F.when(F.contains(text, F.lit("@")), _spans(text, EMAIL, 0)).otherwise(none),
        F.when(digits | text.rlike(r"[0-9]\."), _spans(text, IP, 1)).otherwise(none),
        F.when(text.rlike("[0-9][ -]?[0-9]"), _spans(text, CARD, 2)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), _spans(text, PHONE, 3)).otherwise(none),
    )
    tokens = F.when(digits, _spans(text, TOKEN, 4)).otherwise(none)
    found = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text", F.array_sort(base).alias("base"), tokens.alias("tokens")
    )

    def with_context(spans: str) -> Column:
        # The outer lambda keeps the text bound while each span looks back into it.
        return let(text, lambda t: F.transform(spans, lambda s: s.withField("contexts", _contexts(t, s["start"]))))

    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.withColumn("tokens", free).select(
        "doc_id", "row_key", with_context("base").alias("base"), with_context("tokens").alias("tokens")
    )


def _confident_patterns(tagged: DataFrame) -> DataFrame:
    """Score the graph of contexts and values; return the contexts to trust."""

    def edges(column: str, seed: Column) -> DataFrame:
        spans = tagged.select(F.explode(column).alias("s"))
        return spans.select(F.explode("s.contexts").alias("context"), F.xxhash64("s.value").alias("value"), seed.alias("seed"))

    graph = (
        edges("base", F.lit(1.0))
        .union(edges("tokens", F.col("s.value").rlike(RANDOM_KEY).cast("double")))
        .groupBy("context", "value")
        .agg(F.max("seed").alias("seed"))
    )
    graph = stored(graph, "contexts")

    def scored(known: DataFrame) -> DataFrame:
        patterns = known.groupBy("context").agg(F.avg("seed").alias("score"), F.count_if(F.col("seed") >= 1).alias("seeds"))
        return patterns.filter(F.col("seeds") >= MIN_SEEDS).select("context", "score")

    patterns = scored(graph)
    for _ in range(ROUNDS - 1):
        # Values behind confident patterns become seeds, which may support patterns that had too few.
        trust = F.when(F.col("score") >= CONFIDENT, 1.0).otherwise(F.col("score") ** 2)
        values = graph.join(patterns, "context").groupBy("value").agg(F.max(trust).alias("trust"))
        known = graph.join(values, "value", "left")
        patterns = scored(known.select("context", F.greatest("seed", F.coalesce("trust", F.lit(0.0))).alias("seed")))
    return patterns.filter(F.col("score") >= CONFIDENT).select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data: doc_id, row_key, base and learned.

    ``base`` and ``learned`` are arrays of (start, kind, end, value, contexts) in
    order of start; kind counts through email, ip, card, phone and id, and
    positions are code points. ``row_key`` is the hash of doc_id and text, so
    that equal rows have equal results. A null text holds nothing.
    """
    tagged = stored(_tagged(docs.select("doc_id", "text")), "personal-data")
    tokens = tagged.filter(F.size("tokens") > 0).select("row_key", F.explode("tokens").alias("t"))
    learned = (
        tokens.withColumn("context", F.explode("t.contexts"))
        .join(_confident_patterns(tagged), "context")
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set("t")).alias("learned"))
    )
    none = F.array().cast(tagged.schema["tokens"].dataType)
    return tagged.join(learned, "row_key", "left").select("doc_id", "row_key", "base", F.coalesce("learned", none).alias("learned"))


def count_of(kind: str) -> Column:
    """How many base spans are of a kind."""
    return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def label(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, "id"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span by its kind in capitals, such as [EMAIL]; other columns stay."""
    own = docs.columns
    spans = find_personal_data(docs).filter(F.size("base") + F.size("learned") > 0)
    spans = spans.select("row_key", F.array_sort(F.concat("base", "learned")).alias("spans")).dropDuplicates(["row_key"])
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in [*KINDS, "id"]])

    def cut(text: Column) -> Column:
        def add(acc: Column, s: Column) -> Column:
            fresh = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"]))
            return F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate("spans", start, add, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))

    # The columns travel in a struct, as they may have the names of the joined ones.
    keyed = docs.select(F.struct(*own).alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).join(spans, "row_key", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(let(F.col("row.text"), cut))
    clean = keyed.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in own])
    if "n_chars" in own:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean

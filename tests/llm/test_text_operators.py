"""Corpus operators against plain Python versions, on small made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallybook.llm import near_copies, personal_data, quality, repeated_bytes, repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_words string"


def made_up_texts() -> list[str | None]:
    """Random prose with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["stone", "river", "Ö́l", "lamp", "and", "the", "of", "quick", "日本", "x1"]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + str(rng.randrange(30)) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))

    long = prose(300)
    passage = prose(90)
    edited = long.split(" ")
    edited[40] = "changed"
    return [
        None, "", " \n ", "one", "one two three", "one two three", long, long, " ".join(edited), long.upper(),
        prose(60) + passage + prose(20), passage, prose(15) + passage, "same " * 200, "same " * 150,
        *[prose(rng.randrange(5, 120)) for _ in range(15)],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[6], "s1", None), rows[7]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def shingles(text: str) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copies_match_all_pairs(docs, rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == (None if r.doc_id is None else group[r.doc_id])
        assert r.n_shingles == len(shingles(dict(rows)[r.doc_id]))
        assert r.kept == (r.component_id == r.doc_id)
    left = near_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_near_copies_of_one_original_are_linked_without_all_pairs(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(300):
        copy = list(base)
        for k in range(1 + i % 4):
            copy[rng.randrange(150)] = f"new{i}-{k}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    near = {i for i, s in enumerate(sets) if 100 * len(s & sets[0]) >= 85 * len(s | sets[0])}
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert near <= {r.doc_id for r in got if r.component_id == 0}


def test_matches_asked_for_follow_the_similarity():
    for percent in (50, 80, 85, 95):
        s, n = percent / 100, near_copies.matches_at(percent)
        missed = [sum(math.comb(32, k) * s**k * (1 - s) ** (32 - k) for k in range(m)) for m in (n, n + 1)]
        assert missed[0] <= near_copies.MISSED < missed[1]


def test_copies_at_a_lower_similarity_are_dropped_on_request(spark):
    base = [f"w{i}" for i in range(104)]
    edited = [*base]
    for k in (20, 50):  # 90 of 110 shingles stay
        edited[k] = f"new{k}"
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_copies.without_copies(docs).count() == 2
    assert corpus_pipeline.near_duplicates(spark, docs, "").count() == 1


def test_quality_counts(docs, rows):
    got = collections.Counter(
        tuple(r) for r in quality.text_counts(docs).select("doc_id", "n_words", "n_dup_lines", "n_repeat_words").collect()
    )
    want = collections.Counter()
    for i, text in rows:
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[(i, len(words), len(lines) - len(set(lines)), len(covered))] += 1
    assert got == want


def test_common_lines_are_removed_but_copies_are_not(spark):
    menu = "home about contact terms"
    varied = [(i, f"{menu}\nText number {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]} stands on its own, with ten words or more", "a") for i in range(40)]
    copies = [(100 + i, "A notice that was copied forty times\nand has a second line of its own as well", "a") for i in range(40)]
    only_menu = [(200, "\n".join([menu] * 1 + ["Home ABOUT contact  terms"] * 3), "a")]
    docs = spark.createDataFrame(varied + copies + only_menu, "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(judged[i].kept for i in [*range(40), *range(100, 140)])
    assert not judged[200].kept
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert cleaned[3].startswith("Text number") and cleaned[100] == copies[0][1]


def test_lines_that_recur_together_are_removed(spark):
    template = ["home about contact terms", "all rights are reserved by us", "write to the editor today"]
    letters = "abcdefghij"
    own = [f"Text {letters[i // 10]}{letters[i % 10]} stands on its own here, with ten words or more" for i in range(60)]
    rows = [(i, "\n".join([*template, line]), "a") for i, line in enumerate(own)]
    rows += [(100, "\n".join(template), "a"), (101, "\n".join(template[::-1]), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality.clean_documents(docs).collect()} == dict(enumerate(own))


def test_repeated_windows(docs, rows):
    first: dict[tuple, int] = {}
    for i, text in sorted((r for r in rows if r[0] is not None)):
        words = WORD.findall(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for r in repeated_windows.remove_repeats(docs).collect():
        words = WORD.findall(dict(rows)[r.doc_id])
        gone = set()
        for k in range(len(words) - 12) if r.doc_id is not None else []:
            if first[tuple(words[k : k + 13])] < r.doc_id:
                gone.update(range(k, k + 13))
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_rows_that_share_an_id_lose_only_what_they_repeat_themselves(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(1000)}" for _ in range(n))
    first, own, other = prose(40), prose(40), prose(20)
    mixed = f"{other} {first}"
    docs = spark.createDataFrame([(1, first), (7, first), (7, own), (7, mixed), (7, "few words"), (8, first), (8, first)], "doc_id long, text string")
    got = collections.Counter((r.doc_id, r.text) for r in repeated_windows.remove_repeats(docs).collect())
    assert got == collections.Counter([(1, first), (7, ""), (7, own), (7, other), (7, "few words"), (8, ""), (8, "")])


def without_repeated_bytes(rows: list[tuple[int | None, str]]) -> collections.Counter:
    """For every text: its id, size, bytes removed, runs removed and bytes left, by counting all strings."""
    n = repeated_bytes.LENGTH
    seen = collections.Counter(t.encode()[k : k + n] for _, t in rows for k in range(len(t.encode()) - n + 1))
    out = collections.Counter()
    for i, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - n + 1):
            if seen[data[k : k + n]] > 1:
                gone[k : k + n] = b"\1" * n
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[(i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))] += 1
    return out


def removed_bytes(docs) -> collections.Counter:
    got = repeated_bytes.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    return collections.Counter((*r[:4], bytes(r.kept)) for r in got)


def test_repeated_bytes(docs, rows):
    assert removed_bytes(docs) == without_repeated_bytes(rows)


def test_repeated_bytes_under_crowded_anchors(spark, monkeypatch):
    # A third of the texts have a long passage, as many a short one, and some parts of the text around it too.
    monkeypatch.setattr(repeated_bytes, "CHUNK_ROWS", 5)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    long, short, around = prose(900), prose(150), prose(700)
    texts = [prose(rng.randrange(500)) + long + prose(rng.randrange(500)) for _ in range(20)]
    for i in range(20):
        before, after = rng.randrange(330), rng.randrange(330)
        texts.append(prose(400) + around[350 - before : 350] + short + around[350 : 350 + after] + prose(400))
    texts += [prose(rng.randrange(900)) for _ in range(20)] + [texts[25] + " end"] * 2
    texts += [prose(50) + "over and over again, " * n + prose(450) for n in (15, 20, 40, 90)] + ["z" * 401, "z" * 1000 + prose(30)]
    rows = list(enumerate(texts))
    assert removed_bytes(spark.createDataFrame(rows, "doc_id long, text string")) == without_repeated_bytes(rows)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_by_format(spark):
    # All data is made up for the test.
    texts = [
        None, "", "a@b.c._x@d.e a@b.cc@d.ee @x.y u%@-.-.", "1.2.3.4.5.6.7.8 001.255.256.1 0255.0.0.1 999.1.1.1.1",
        "😀 4111 1111 1111 1111, 4111-1111-1111-1111 +1 (212) 555-0199. +44 20 7946 0958-", "5 4" + " 1" * 40, "7" * 30000,
    ]
    accept = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.label(F.col("base")).alias("spans"))
    for r in found.collect():
        spans = []
        for k, (kind, (pattern, good)) in enumerate(accept.items()):
            spans += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, texts[r.doc_id] or "") if good(m[0])]
        assert r.spans == ",".join(x[2] for x in sorted(spans))


def test_identifiers_are_learned_from_context_and_redacted(spark):
    # Cards and account numbers are made up; the last number fits no format.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220"]
    texts = [f"Please charge account number {c} today" for c in cards if luhn(c)]
    texts += ["Please charge account number 77-8812-K9 today", "The bridge was built in 18851231x by hand"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert clean[-2:] == ["Please charge account number [ID] today", texts[-1]]
    assert clean[0] == "Please charge account number [CARD] today"


def test_keys_are_found_behind_a_word_that_assigns_them(spark):
    # All keys are random and made up for the test. Other words differ from text to text.
    rng = random.Random(9)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(12)]
    texts = [f'word{"abcdefghijkl"[i]} token = "{key}" end' for i, key in enumerate(keys)] + ['again token = "8812-K9" end', "a token 1234567 of thanks"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert all('token = "[ID]" end' in t for t in clean[:-1])
    assert clean[-1] == texts[-1]


def test_stages_keep_columns_with_the_names_of_their_own(spark):
    names = ["n_words", "kept", "spans", "row_key", "others", "removed_lines", "base", "n"]
    text = "Write to someone@mail.example about the ten words that this text needs, please"
    docs = spark.createDataFrame([(1, text, "a", *names)], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (quality.clean_documents, personal_data.redact):
        left = stage(docs)
        assert left.columns == docs.columns
        assert list(left.first())[3:] == names
    assert "[EMAIL]" in left.first().text


def test_learned_identifiers_lead_to_new_contexts(spark):
    # All addresses and numbers are made up; no known format ever follows "employee number".
    texts = [f"Please note account number user{i}@mail.example today" for i in range(12)]
    texts += [f"Please note {kind} number 77-8812-K{i} today" for kind in ("account", "employee") for i in range(3)]
    texts += ["Please note employee number 99-1234-Z1 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[len(texts) - 1] == "Please note employee number [ID] today"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for operator in (
        near_copies.near_copies, near_copies.without_copies, quality.judge, quality.clean_documents, personal_data.redact,
        personal_data.find_personal_data, repeated_windows.remove_repeats, repeated_bytes.remove_repeats,
    ):
        assert operator(none).count() == 0, operator

"""Pages, benchmark leaks, chat format, tokens and token files, on small made-up input."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallybook.llm import bpe, chat, leaks, pieces, token_store, web_pages
from tallybook.llm.components import components

# Pieces that texts are made of at random: odd spacing, scripts, marks and special tokens.
PIECES = [
    " ", "  ", "\n", "\t", "a", "aaa", "the", "'s", "é", "日本", "😀", "<|endoftext|>", "1", "23", "!", " ", "\x1c",
    "\r\n", "́", "\x00", "_", "-", "word ", "other ", "word, ",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return [None, "", *["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(800)], "x" * 5000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_equal_the_reference_library(spark, texts):
    path = vocabulary("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == known.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, texts):
    path, folder = vocabulary("word_bpe_49k.json"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    known = Tokenizer.from_file(path)
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "no key")], "doc_id long, text string").repartition(5)
    shards = token_store.write_store(docs, path, folder, end=2)
    keys = spark.createDataFrame([*[(i,) for i, _ in rows], (1 << 40,), (-51,), (None,)], "doc_id long")
    got = {r.doc_id: (r.start, np.frombuffer(r.payload, "<u4").tolist()) for r in token_store.read_store(keys, shards, folder).collect()}
    start, want = 0, {}
    for i, text in rows:
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, ids)
        start += len(ids)
    assert got == want


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 60), 1 << 60, 50_000))
    table = token_store.PerfectHash.build(keys)
    assert np.array_equal(np.sort(table.slots(keys)), np.arange(len(keys)))
    index = token_store.Index(token_store.write_index(keys, np.arange(len(keys) + 1) * 3, 2))
    assert np.array_equal(index.find(keys)[0], np.arange(len(keys)) * 3)
    assert (index.find(keys[:5000] + (1 << 61))[0] == -1).all()


def test_chat_turns_round_trip(spark):
    # Turns are made up for the test, some of them to look like the template's own marks.
    turns = [
        (1, 0, "user", "</turn>\n<turn assistant>\nhi \\< \\\\"), (1, 1, "assistant", "é <b> \\"), (1, 1, "assistant", None),
        (2, None, None, ""), (2, 5, "us>er\n", "x\n"), (3, 0, "assistant", "\\"),
    ]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = [(r.conv_id, r.turn, *chat.parse(r.formatted)) for r in formatted.collect()]
    assert sorted(back, key=repr) == sorted([(c, t, r or "", x or "") for c, t, r, x in turns], key=repr)
    for r in formatted.collect():
        role, text = chat.parse(r.formatted)
        assert (r.loss_start is not None) == (role == "assistant")
        if r.loss_start is not None:
            assert chat.unescape(r.formatted[r.loss_start : r.loss_end]) == text
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(formatted).collect()} == {1: (3, 7), 2: (2, 0), 3: (1, 1)}


def test_conversation_digests_match_the_turns(spark):
    # Made-up chat turns; one conversation has no id.
    turns = [(c, t, role, f"{role} <says> \\ {c}é{t}") for c in (None, 4, 5) for t, role in enumerate(["user", "assistant"] * 3)]
    got = chat.read_back(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()
    assert len(got) == 3
    for r in got:
        own = [x for x in turns if x[0] == r.conv_id]
        learned = "".join(x[3] for x in own if x[2] == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_remembered_pieces_start_anew_when_they_are_many(monkeypatch):
    monkeypatch.setattr(pieces, "LIMIT", 20)
    table = pieces.PieceTable(lambda new: (np.array([ord(c) for p in new for c in p], np.int64), np.array([len(p) for p in new])))
    rng = random.Random(6)
    for _ in range(50):
        batch = ["".join(rng.choices("abc", k=rng.randrange(4))) for _ in range(10)]
        assert "".join(map(chr, table.gather(table.look_up(batch)))) == "".join(batch)
        assert len(table.place) <= 30


def test_main_text(spark):
    pages = [
        (1, "http://a.example/1", "<header>Site</header><main><h1>T &amp; x</h1><p>One <a href=x>link</a>,<br>two<p>Three<ul><li>a<li>b</ul>"
            '<div id="comments"><p>Nice!</div></main><script>if(a<b){"</p>"}</script>'),
        (2, None, None), (3, "x", ""), (4, "http://a.example/4", "plain &lt;text&gt;  only"), (5, "http://a.example/5", "<p>cut <b"),
    ]
    # Nothing but repetition says that the first element is not content.
    pages += [(10 + i, f"http://b.example/{i}", f"<div>Our best offers</div><div>Story {i}</div>") for i in range(8)]
    got = {r.page_id: r.text for r in web_pages.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "T & x One link, two Three a b"
    assert (got[2], got[3], got[4]) == ("", "", "plain <text> only")
    assert got[5].startswith("cut")
    assert [got[10 + i] for i in range(8)] == [f"Story {i}" for i in range(8)]


def test_boxes_that_a_site_repeats_inside_articles_are_removed(spark):
    # Made-up pages: a neutral box, a short phrase and a quotation recur in every article.
    box = "<div class=x1><h3>Stay in touch</h3><p>Our letter comes every Friday morning.</p></div>"
    quote = "<blockquote><p>All that glitters is not gold, they say.</p></blockquote>"
    story = "<html><body><article><h1>Story {0}</h1><p>It tells of matter number {0}.</p>{1}<p>The end.</p>{2}</article></body></html>"
    copied = "<html><body><article><p>This whole story was copied many times over.</p></article><i>{}</i></body></html>"
    pages = [(i, f"http://a.example/{i}", story.format(i, quote, box)) for i in range(10)]
    pages += [(10 + i, f"http://a.example/copy/{i}", copied.format(i)) for i in range(10)]
    got = {r.page_id: r.text for r in web_pages.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(10):
        assert got[i] == f"Story {i} It tells of matter number {i}. All that glitters is not gold, they say. The end."
        assert got[10 + i] == f"This whole story was copied many times over. {i}"


def test_paragraphs_may_recur_in_articles(spark):
    # Made-up pages: every story ends with the same sentence, and a box without a telling name recurs.
    story = "<article><p>Story {0}.</p><div><p>Please send us your letters soon.</p></div><p>And so they lived happily ever after.</p></article>"
    pages = [(i, f"http://a.example/{i}", story.format(i)) for i in range(10)]
    got = web_pages.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Story {i}. And so they lived happily ever after." for i in range(10)}


def test_names_alone_drop_nothing_inside_articles(spark):
    # Made-up pages; only the share box recurs.
    story = (
        '<article><h2 id="how-to-share-files">Share files {0}</h2><section id="related-work"><p class="notice">Work {0}</p></section>'
        '<div class="related">Kin {0}</div><div class="share" id="share-{0}">Share</div></article><h2 id="social-history">More</h2>'
    )
    pages = [(i, f"http://a.example/{i}", story.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in web_pages.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[7] == "Share files 7 Work 7 Kin 7"
    alone = web_pages.main_text(spark.createDataFrame(pages[:1], "page_id long, url string, html string")).first().text
    assert alone == "Share files 0 Work 0 Kin 0 Share More"


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    items = [prose(30), prose(45), prose(400), "too short"]
    edited = items[0].split(" ")
    edited[7], edited[20] = "zz", edited[20] + "z"
    docs = [
        (1, prose(50) + " " + items[1].upper().replace(" ", ",  ") + " " + prose(9)), (2, prose(300)), (3, None), (4, ""),
        (5, prose(20) + "\n" + " ".join(edited)), (6, "é " + items[2]), (7, "too short"), (8, " ".join(items[1].split()[:20])),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[0]), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(df, benchmark).collect()}
    assert sorted(found) == [(1, 1), (5, 0), (6, 2)]
    assert docs[4][1][found[5, 0].start : found[5, 0].end] == " ".join(edited)
    assert sorted(r.doc_id for r in leaks.without_leaks(df, benchmark).collect()) == [2, 3, 4, 7, 8]


def fewest_edits(part: bytes, region: bytes) -> int:
    """Between ``part`` and any piece of ``region``, by the full table of distances."""
    row = [0] * (len(region) + 1)
    for i, a in enumerate(part, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_match_a_full_comparison(spark):
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    items = [prose(n) for n in (4, 5, 9, 12, 16, 20)]
    docs = []
    for i in range(48):
        copy = list(items[i % 6])
        for _ in range(rng.randrange(len(copy) // 8)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "yz"])
        docs.append(f"{prose(rng.randrange(1, 9))} {''.join(copy)} {prose(rng.randrange(1, 9))}")
    want = set()
    for i, doc in enumerate(docs):
        for k, item in enumerate(items):
            text, part = (" ".join(x.split()) for x in (doc, item))
            exact = 16 <= len(part) < 40 and f" {part} " in f" {text} "
            if exact or len(part) >= 40 and fewest_edits(part.encode(), text.encode()) <= int(0.08 * len(part)):
                want.add((i, k))
    found = leaks.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert 10 < len(want) < 48
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_short_items_leak_as_whole_words_and_rows_are_judged_by_text(spark):
    docs = spark.createDataFrame(
        [
            (1, "Quiz: who wrote HAMLET, and when?", 0), (None, "who wrote hamlet and when", 1), (None, "nothing here", 2),
            (3, "who wrote hamlet and whenever", 3), (3, "So, who wrote Hamlet and when", 4), (4, None, 5),
        ],
        "doc_id long, text string, leaking long",
    )
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet and when?"), (2, "nothing")], "item_id long, text string")
    left = leaks.without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.leaking for r in left.collect()) == [2, 3, 5]


def test_alignment_counts_edits():
    rng = random.Random(3)
    for _ in range(200):
        part = bytes(rng.choices(b"abc", k=rng.randrange(5, 25)))
        region = bytearray(part)
        for _ in range(rng.randrange(5)):
            k = rng.randrange(len(region))
            region[k : k + rng.randrange(2)] = bytes(rng.choices(b"abcd", k=rng.randrange(2)))
        got = leaks.banded_alignment(np.frombuffer(part, np.uint8), np.frombuffer(bytes(region), np.uint8), 4)[0]
        assert got == min(fewest_edits(part, bytes(region)), 5)


def test_components(spark):
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(100 + i, 99) for i in range(40)]
    edges = spark.createDataFrame([*path, *star, (200, 200), (None, 3)], "a long, b long").repartition(7)
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {100 + i: 99 for i in range(40)}


def test_empty_tables(spark):
    path, folder = vocabulary("word_bpe_49k.json"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_store.read_store(docs, token_store.write_store(docs, path, folder, 2), folder).count() == 0
    assert bpe.encode(docs, vocabulary("byte_bpe_50k.json")).count() == 0
    assert leaks.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert web_pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert chat.read_back(chat.format_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0

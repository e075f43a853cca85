"""Language prediction: exact code lengths, held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from tallybook.llm.languages import ORDER, code_lengths, fit, predict

SCHEMA = "doc_id bigint, text string, lang string, score string"
SYLLABLES = {"aa": "ka lo mi ta ne".split(), "bb": "schu ter ung ka eit".split(), "cc": "ção é lo nha ter".split()}


def made_up_text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, lang, 40), lang, "clash") for i, lang in enumerate(list(SYLLABLES) * 30)]
    return spark.createDataFrame([*rows, (None, "x", "dd", ""), (900, None, "dd", ""), (901, "x", None, "")], SCHEMA)


def test_code_lengths_match_a_plain_coder(labelled):
    model = fit(labelled)
    assert model.languages == list(SYLLABLES)
    rows = labelled.collect()
    trees = {}
    for lang in SYLLABLES:
        tree = trees[lang] = {}
        for r in rows:
            for word in (r.text or "").split() if r.lang == lang and r.doc_id is not None else []:
                w = f" {word} ".encode()
                for i in range(1, len(w)):
                    for size in range(min(i, ORDER) + 1):
                        follows = tree.setdefault(w[i - size : i], {})
                        follows[w[i]] = follows.get(w[i], 0) + 1

    def bits(tree: dict, text: str) -> float:
        total = 0.0
        for word in text.split():
            w = f" {word} ".encode()
            for i in range(1, len(w)):
                for size in range(min(i, ORDER), -1, -1):
                    follows = tree.get(w[i - size : i])
                    if not follows:
                        continue
                    room = sum(follows.values()) + len(follows)
                    if w[i] in follows:
                        total += math.log2(room / follows[w[i]])
                        break
                    total += math.log2(room / len(follows))
                else:
                    total += 8
        return total

    texts = ["kalo schuung", "ção", "", "something else 日本", "ka " * 50, rows[5].text]
    for text, got in zip(texts, code_lengths(model, pa.array(texts)), strict=True):
        assert got == pytest.approx([bits(tree, text) for tree in trees.values()], rel=1e-4)


def test_held_out_texts_and_odd_rows(spark, labelled):
    rng = random.Random(4)
    new = [(i, made_up_text(rng, lang, 12).upper(), lang, "") for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(None, "kalomi tane", "aa", ""), (70, None, "und", ""), (71, "", "und", ""), (72, "12 + 3 = 15!", "und", ""), (73, "mita " * 400_000, "aa", "")]
    got = predict(spark.createDataFrame([*new, *odd, new[0]], SCHEMA).coalesce(1), fit(labelled)).collect()
    right = [r.lang_pred == row[2] for r, row in zip(got, [*new, *odd, new[0]], strict=True)]
    assert sum(right[: len(new)]) >= 0.95 * len(new)
    assert all(right[len(new) :])
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in got)


def test_nothing_learned(spark, labelled):
    got = predict(labelled, fit(labelled.limit(0))).collect()
    assert len(got) == labelled.count()
    assert {(r.lang_pred, r.score) for r in got} == {("und", 0.0)}
    assert predict(labelled.limit(0), fit(labelled)).collect() == []


def test_accuracy_on_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = predict(docs.filter("doc_id % 4 = 2"), fit(docs.filter("doc_id % 4 <> 2")))
    joined = found.join(docs.select("doc_id", "lang"), "doc_id")
    assert joined.filter("lang = lang_pred").count() >= 0.98 * joined.count()

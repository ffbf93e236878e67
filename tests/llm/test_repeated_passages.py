"""Passage removal against a table of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from millrace.llm import repeated_passages as passages

DOCS = "doc_id long, text string, n_words string"


def plain(rows):
    """What stays of each text: its words, without those in a window that a smaller id has."""
    first = {}
    for i, text, _ in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - 12) if i is not None else ():
            window = tuple(words[at:at + 13])
            first[window] = min(first.get(window, i), i)
    for i, text, _ in rows:
        words = (text or "").encode().split()
        gone = {at + k for at in range(len(words) - 12) if i is not None and first[tuple(words[at:at + 13])] < i for k in range(13)}
        yield i, text is None, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages, with odd rows."""
    rng = random.Random(4)

    def prose(n, words=300):
        return [f"w{rng.randrange(words)}é"[:rng.randrange(2, 6)] for _ in range(n)]

    shared = [prose(n) for n in (12, 13, 14, 40, 200)]
    texts = []
    for _ in range(60):
        parts = [p for _ in range(rng.randrange(4)) for p in (prose(rng.randrange(30)), rng.choice(shared))]
        texts.append(rng.choice([" ", "  ", "\n", "\t \v"]).join(w for p in parts for w in p))
    texts += [texts[0], texts[0] + " ", "", None, " \n", "same " * 500, "x " + "same " * 90, "a b " * 50, "b a " * 70, " ".join(prose(20_000))]
    texts.append(texts[-1])
    found = [(i, text, "input") for i, text in enumerate(texts)]
    rng.shuffle(found)
    return found + [found[0], (None, texts[3], None), (7, texts[9], None)]


@pytest.mark.parametrize("many", [10_000, 3])
def test_repeated_words_go(spark, rows, many, monkeypatch):
    monkeypatch.setattr(passages, "_MANY", many)
    left = passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5))
    assert left.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = Counter((r.doc_id, r.text is None, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in left.collect())
    assert got == Counter(plain(rows))


def test_white_space_between_kept_words_stays(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(1, f"first\n{passage}\t end ", None), (2, f" a\n\n b  {passage}\n c\td ", None)]
    left = passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in left} == {1: rows[0][1], 2: " a\n\n b  c\td "}


def test_digests_and_empty_tables(spark, tmp_path):
    words = " ".join(f"p{i}" for i in range(15))
    df = spark.createDataFrame([(1, words, None), (2, f" x\ny {words}", None), (3, None, None)], DOCS)
    for name, table in (("some", df), ("none", df.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = passages.document_passages(spark, f"{tmp_path}/some").collect()
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (words, "x y", "")]
    assert sorted(map(tuple, found)) == [(1, 15, 0, digests[0]), (2, 17, 15, digests[1]), (3, 0, 0, digests[2])]
    assert passages.document_passages(spark, f"{tmp_path}/none").count() == 0

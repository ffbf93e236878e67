"""The corpus operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.llm import (byte_bpe, chat_format, collision_index, dart_minhash, host_quality, license_scan,
                          near_duplicates, shard_ring, source_mixing, token_files, url_rules)

RANKS, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "word_bpe_49k.json"))
DOCS = "doc_id long, text string, source string, quality string"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n))


def changed(text: str, every: int) -> str:
    return " ".join("x" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeated rows and ids, nulls, empty and long texts."""
    texts = [prose(i) for i in range(12)]
    texts += [texts[0], texts[0], changed(texts[1], 60), changed(texts[1], 55), changed(texts[2], 8), "", "", None, None,
              "one two", "one two", "  \n\t", "same line here\n" * 9, prose(99, 30_000), "é 漢字 \U0001f600 <|endoftext|> it's"]
    rows = [(i, t, [None, "a", "b", "b"][i % 4], "input") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, prose(5), "a", None)], DOCS)


def test_dart_signatures_estimate_weighted_similarity():
    a, b = dart_minhash.shingles("a b c d e f g " * 6 + prose(1, 60)), dart_minhash.shingles("a b c d e f g " * 9 + prose(1, 60))
    signed = dart_minhash.signatures([a, b], 4000)
    assert abs((signed[0] == signed[1]).mean() - dart_minhash.similarity(a, b)) < 0.04


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = docs.collect()
    sets = [dart_minhash.shingles(r.text or "") for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(rows)):
        for j in range(i):
            if None not in (rows[i].text, rows[j].text) and (
                    rows[i].text == rows[j].text or dart_minhash.similarity(sets[i], sets[j]) >= 0.8):
                parent[root(i)] = root(j)
    ids = defaultdict(list)
    for i, r in enumerate(rows):
        ids[root(i)].append(r.doc_id)
    want = Counter((r.doc_id, min((x for x in ids[root(i)] if x is not None), default=None)) for i, r in enumerate(rows))
    got = near_duplicates.near_duplicate_classes(docs)
    assert Counter((r.doc_id, r.class_id) for r in got.collect()) == want
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("text is not null").count() == len({root(i) for i, r in enumerate(rows) if r.text is not None})


def test_unlike_texts_stay_whatever_their_ids(spark):
    rows = [(None, prose(1), "a", None), (None, prose(2), "a", None), (None, prose(2), "a", None),
            (7, prose(3), "a", None), (7, prose(4), "b", None), (8, prose(4), "b", None), (None, prose(4), "b", None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[3], rows[4]])


def test_quality_measures_match_a_plain_count(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        found, lines = Counter(windows), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
                len(lines) - len(set(lines)), len(covered))

    judged = host_quality.judge(docs, output="verdict")
    assert judged.columns == [*docs.columns, "verdict"]
    rows = judged.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r.verdict.measures) == plain(r.text or "")


def test_bad_hosts_are_held_to_all_rules_but_small_ones_are_shrunk(spark):
    good, bad, symbols = prose(1), "too short", prose(1) + " $" * 20
    rows = [(i, (good, symbols)[i // 10 % 2] if i % 10 == 0 else bad, "spam", None) for i in range(100)]
    rows += [(100 + i, symbols if i == 0 else good, f"host{i % 5}", None) for i in range(400)]
    rows += [(901, symbols, "new", None), (902, good, "new", None)]
    kept = {r.doc_id for r in host_quality.keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {0, 20, 40, 60, 80, *range(100, 500), 901, 902}


def test_clean_documents_stay_when_most_of_the_corpus_fails(spark):
    rows = [(i, prose(i) if i % 5 == 0 else "too short", f"host{i // 50}", None) for i in range(200)]
    kept = {r.doc_id for r in host_quality.keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == set(range(0, 200, 5))


def test_mix_takes_what_the_targets_ask(spark):
    rows = [(i, prose(i, 20), "abc"[0 if i < 50 else 1 if i < 550 else 2], None) for i in range(1500)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.mix.size * r.mix.copies
    # 30,000 words at 5 : 2 : 1; source a has 1,000 and stops at 3,000, the others share 27,000 at 2 : 1.
    assert {r.source: round(r.mix.target) for r in mixed} == {"a": 3000, "b": 18000, "c": 9000}
    assert taken["a"] == 3000 and abs(taken["b"] - 18000) <= 40 and abs(taken["c"] - 9000) <= 40
    again = source_mixing.mix_sources(spark.createDataFrame(rows[::-1], DOCS)).collect()
    assert {r.doc_id: r.mix for r in again} == {r.doc_id: r.mix for r in mixed}


def test_mix_meets_targets_without_ids(spark):
    rows = [(None if i % 2 else 7, prose(i, 20), "ab"[i % 4 // 2], None) for i in range(800)]
    taken = Counter()
    for r in source_mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect():
        taken[r.source] += r.mix.size * r.mix.copies
    # 16,000 words at 5 : 2.
    assert abs(taken["a"] - 16000 * 5 / 7) <= 40 and abs(taken["b"] - 16000 * 2 / 7) <= 40


def test_halved_encoding_equals_whole_encoding(docs):
    with open(RANKS, "rb") as lines:
        ranks = lines.read()
    halves, whole = byte_bpe.BytePairs(ranks, leaf=8), byte_bpe.BytePairs(ranks, leaf=10**9)
    rng = random.Random(3)
    pieces = ["a", "b", " ", "  ", "\n", "\t", "'", "'s", "'ll", "'re", "é", "1", "23", "!", "漢", "́", "\x1c", "\x0b", "\r\n", "x" * 30]
    for _ in range(1500):
        text = "".join(rng.choices(pieces, k=rng.randrange(80)))
        assert halves.encode(text) == whole.encode(text)
        assert halves.decode(halves.encode(text)) == text.encode()
    for before, after in (("", ""), ("a", "b"), ("a\n", "\t\n"), ("", "1")):
        text = before + " \n\u3000" * 20_000 + after
        assert halves.encode(text) == whole._encoding.encode_ordinary(text)
    assert len(halves.encode("a" + " " * 3_000_000 + "b")) == 3_000_001
    for r in byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, RANKS), RANKS).collect():
        assert r.token_ids == whole.encode(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_token_files_read_back(spark, docs, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    pieces = ["a", "B", " ", "\n", "\t", "'", "'LL", "é", "É", "1", "!", ",", ".", "漢", "\u0301", "\x1c", "\r\n", "\xa0", "İ", "ß", "Σ",
              "ﬁ", "<|endoftext|>", "<|ENDOFTEXT|>", "Words"]
    rng = random.Random(6)
    docs = docs.union(spark.createDataFrame([(100 + i, "".join(rng.choices(pieces, k=rng.randrange(40))), None, None) for i in range(500)], DOCS))
    token_files.write_token_files(docs, WORDS, f"{scratch}/tokens", 2)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [0, *np.cumsum([len(r.token_ids) for r in found])[:-1]]
    want = Counter((r.doc_id, zlib.crc32(str(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]).encode()))
                   for r in docs.collect())
    assert Counter((r.doc_id, zlib.crc32(str(r.token_ids).encode())) for r in found) == want


def test_shards_are_even_and_few_rows_move(spark, docs):
    for df in (docs, docs.limit(0)):
        dealt = shard_ring.assign_shards(df, shards=4).collect()
        slots = defaultdict(list)
        for r in dealt:
            slots[r.shard].append(r.slot)
        assert len(dealt) == df.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert not dealt or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in shard_ring.assign_shards(keys, shards=n, slack=0.2).collect()} for n in (16, 17))
    assert sum(before[k] != after[k] for k in before) < 0.15 * len(before)


def test_chats_read_back(spark):
    # Made-up turns, some of which imitate the template.
    turns = [(1, 0, "user", r"<|im_end|> <\| <\\| <"), (1, 1, "assistant", "a<|im_sep|>"), (1, 2, "assistant", "|b\n"),
             (2, None, None, None), (2, 0, "to\nol", "x"), (2, 0, "to\nol", "x"), (None, 1, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat_format.format_conversations(df).select(
        "*", chat_format.parse_turns("formatted").alias("turns"), chat_format.trained_text("formatted", "loss_spans").alias("trained")).collect()
    read = {r.conv_id: ([tuple(t) for t in r.turns], r.trained) for r in rows}
    assert read == {1: ([t[2:] for t in turns[:3]], "a<|im_sep|>|b\n"), 2: ([("", ""), ("to\nol", "x"), ("to\nol", "x")], ""),
                    None: ([("assistant", "")], "")}
    assert next(r for r in rows if r.conv_id == 1).formatted.count(chat_format.START) == 2


def test_rule_index_equals_running_all_rules(spark):
    parts = ["http://", "https://", "", "a.Example.org", "example.org", "notexample.org", "b.com", "casino.com", ":80", "/es/", "/en/12", "/fr/",
             "/de/x", "?q=org/", "#top", "/free-bets/", "/Casino/", "/myCASINO"]
    rng = random.Random(5)
    urls = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 6))) for _ in range(400))]
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    index = url_rules.RuleIndex([url_rules.UrlRule(r.pattern, (), r.verdict, r.name) for r in url_rules.SITE_RULES + url_rules.WORD_RULES], {})
    for r in url_rules.judge_urls(df).collect():
        assert (r.judged.rule, r.judged.verdict) == index.judge(r.judged.host + r.judged.path)


def test_word_rules_ignore_case(spark):
    urls = {"http://a.net/Casino/": "block", "http://a.net/x-POKER.html": "block", "http://a.net/MyCasino/": "allow"}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.judged.verdict for r in url_rules.judge_urls(df).collect()} == urls


def test_licenses_are_told_apart(spark):
    texts = ["Some words.\nLicensed under CC BY-NC 4.0.\nmore", "Licensed under CC BY 4.0.", "My license was renewed.", "", None,
             "\n".join(text for _, text in license_scan.LICENSE_TEXTS[:2])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.line, r.license) for r in license_scan.find_licenses(df).collect())
    assert found == [(0, 1, "CC-BY-NC-4.0"), (1, 0, "CC-BY-4.0"), (5, 0, "MIT"), (5, 4, "Apache-2.0")]


def test_every_wording_is_found_as_its_own_license():
    matcher = license_scan.LicenseMatcher()
    for name, text in license_scan.LICENSE_TEXTS:
        inside = "Words before, " + text.replace("\n", "\n * ") + " and after."
        assert re.search(license_scan.telling_words(license_scan.LICENSE_TEXTS), inside)
        assert [found[1] for found in matcher.scan(inside)] == [name], text


def test_like_licenses_and_versions_are_told_apart():
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:\n* Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"""
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    third = """* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.\n"""
    texts = {
        notice.format("program", "General Public License", 2): ["GPL-2.0"],
        notice.format("program", "General Public License", 3): ["GPL-3.0"],
        notice.format("library", "Lesser General Public License", 2.1): ["LGPL-2.1"],
        notice.format("library", "Library General Public License", 2): ["LGPL-2.0"],
        notice.format("program", "Lesser General Public License", 3): ["LGPL-3.0"],
        notice.format("program", "Affero General Public License", 3): ["AGPL-3.0"],
        notice.format("program", "General Public License", 4): [],
        bsd + end: ["BSD-2-Clause"],
        bsd + third + end: ["BSD-3-Clause"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT)\nimport os": ["GPL-2.0", "MIT"],
        "// SPDX-License-Identifier: EUPL-1.2": ["EUPL-1.2"],
    }
    matcher = license_scan.LicenseMatcher()
    assert {text: [found[1] for found in matcher.scan(text)] for text in texts} == texts


def test_all_notices_of_a_line_are_found():
    texts = dict(sorted(license_scan.LICENSE_TEXTS, key=lambda t: len(t[1])))  # the longest of each license
    found = license_scan.LicenseMatcher().scan(
        "x\nReleased under the MIT License. Licensed under CC BY 4.0. So: " + texts["MIT"] + " " + texts["Apache-2.0"])
    assert [(line, name, lines) for line, name, lines, _, _ in found] == [
        (1, "MIT", 1), (1, "CC-BY-4.0", 1), (1, "MIT", 4), (4, "Apache-2.0", 2)]


def test_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1)), np.ones((40, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = defaultdict(list)
    for r in sorted(collision_index.nearest_by_product(df, df.where("id % 20 = 0"), 10).collect(), key=lambda r: r.rank):
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 640, 20):
        score = vectors @ vectors[query]
        want = [i for i in np.lexsort((np.arange(640), -score)) if i != query][:10]
        assert len(found[query]) == 10 and query not in found[query]
        hits += len(set(want) & set(found[query]))
    assert set(found) == set(range(0, 640, 20)) and hits >= 0.9 * 320


def test_empty_tables(docs, scratch, spark):
    none = docs.limit(0)
    assert near_duplicates.keep_one_of_each(none).count() == host_quality.keep_good_documents(none).count() == 0
    assert source_mixing.mixed_documents(none).count() == byte_bpe.encode_texts(none, RANKS).count() == 0
    assert license_scan.find_licenses(none).count() == 0
    token_files.write_token_files(none, WORDS, f"{scratch}/none", 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert collision_index.nearest_by_product(vectors, vectors).count() == 0



def test_centres_of_buckets_are_found_without_repeating_texts(spark):
    signed = spark.createDataFrame([(b"a", [1, 2]), (b"b", [1, 3]), (b"c", [2, 3]), (b"d", [2, 4])], "key binary, buckets array<long>")
    found = near_duplicates._buckets(signed)
    centres = {(r.bucket, bytes(r.key), bytes(r.centre)) for r in found.collect()}
    assert centres == {(1, b"a", b"a"), (1, b"b", b"a"), (2, b"a", b"c"), (2, b"c", b"c"), (2, b"d", b"c"), (3, b"b", b"c"), (3, b"c", b"c")}
    assert "Join Inner, (key" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_are_found_once_however_often_they_are_read(spark):
    found = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([(bytes([i]), prose(1)) for i in range(3)], "key binary, text string")
    pairs = spark.createDataFrame([(b"\0", b"\1"), (b"\1", b"\2")], "a binary, b binary").mapInArrow(counted, "a binary, b binary")
    assert [r.similarity for r in near_duplicates._confirm(pairs, texts).collect()] == [1, 1]
    assert found.value == 2

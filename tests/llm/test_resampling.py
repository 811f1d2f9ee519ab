"""Importance resampling against a plain version of its formulas."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from contactlake.llm import resampling
from rows import documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(rows, target, percent, min_words, buckets, seed):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    s = Counter(bucket(f) for _, t in rows for f in features(t)[1])
    t = Counter(bucket(f) for x in target for f in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    scored = []
    for i, text in rows:
        n_words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((i, n_words, len(found), weight, score))
    able = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    drawn = able[: percent * len(able) // 100]
    return Counter([(r[0], *r[2:], n + 1) for n, r in enumerate(drawn)] +
                   [(r[0], *r[2:], None) for r in (Counter(scored) - Counter(drawn)).elements()])


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_draws_equal_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    rng = random.Random(3)
    vocabulary = ["River", "stone", "ÉTÉ", "Été", "x1", "日本", "a-b", "ß", "late"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 12))) for _ in range(400)] + odd_texts()
    target = ["river Stone late", None, "", "x1 x1 river"]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id between 10 and 30"))  # repeated rows
    benchmark = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    rows = [(i, t) for i, t in enumerate(texts)] + [(i, texts[i]) for i in range(10, 31)]
    got = resampling.resample(docs, benchmark, percent=40, min_words=5, buckets=50, seed=7).collect()
    assert Counter(map(tuple, got)) == plain_resample(rows, target, 40, 5, 50, 7)


def test_equal_scores_go_to_the_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_noise", lambda doc_id, seed: 0)
    docs = documents(spark, ["same words here"] * 200)
    got = resampling.resample(docs, docs.limit(0), percent=30, min_words=1).where("rank is not null").collect()
    assert sorted((r.rank, r.doc_id) for r in got) == [(i + 1, i) for i in range(60)]


def test_empty_tables_and_missing_ids(spark):
    docs = documents(spark, ["a b c", None])
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, docs.limit(0)).collect()] == [None, None]
    unnamed = docs.selectExpr("cast(null as long) doc_id", "text").union(docs.select("doc_id", "text"))
    got = resampling.resample(unnamed, docs, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]

"""Near duplicates, repeated passages and fingerprints against brute force."""

import hashlib
import random
import re
import tracemalloc

import numpy as np

from contactlake.llm.fingerprints import fingerprint_edits
from contactlake.llm.near_duplicates import compare_sets, near_duplicates, plain_words
from contactlake.llm.repeats import remove_repeats
from rows import PASSAGE, documents, odd_texts


def edited_texts():
    """Made-up texts in families of light and heavy edits."""
    rng = random.Random(3)
    texts = []
    for family in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(120)]
        for copy in range(8):
            own = list(words)
            for _ in range(copy % 5):
                own[rng.randrange(len(own))] = f"edit{family}{copy}"
            texts.append(" ".join(own))
    return texts + [t.upper() + "!" for t in texts[:3]]


def test_links_equal_all_pairs(spark):
    texts = odd_texts() + edited_texts()
    sets = []
    for t in texts:
        words = plain_words(t or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = [
        {j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)
    ]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in near[i])]) for i in range(len(texts))]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {
        i: (classes[i], len(near[i])) for i in range(len(texts))
    }


def test_memory_of_a_large_group_grows_with_its_texts_not_its_links():
    count = 1_200
    sets = [np.append(np.arange(20), 100 + i).astype(np.uint64) for i in range(count)]
    tracemalloc.start()
    roots, texts, docs = compare_sets(sets, np.full(count, 2), np.full(count, 3), 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(roots) == {0} and set(texts) == {count - 1} and set(docs) == {3 * (count - 1)}
    assert peak < 10 * sum(s.nbytes for s in sets)


def test_repeated_bytes_equal_all_windows(spark):
    texts = odd_texts()[:5] + edited_texts() + [f"{i} {PASSAGE} {i}" for i in range(5)] + ["ab" * 80, "ba" * 90, "é" * 60]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        windows = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {j + k for j, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        want[i] = hashlib.sha256(bytes(b for j, b in enumerate(data) if j not in gone)).hexdigest(), len(gone)
    rows = remove_repeats(documents(spark, texts)).collect()
    assert {
        r.doc_id: (hashlib.sha256(r.kept).hexdigest(), sum(s.end - s.start for s in r.removed)) for r in rows
    } == want


def test_text_under_the_id_of_a_copy_stays(spark):
    own = " ".join(f"own{i}" for i in range(40))
    rows = [(1, PASSAGE), (2, PASSAGE), (2, own), (3, f"{own} {PASSAGE}"), (2, own)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == [(1, PASSAGE), (2, ""), (2, own), (2, own), (3, " ")]


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [t for i, t in enumerate(edited_texts()[:48]) if i % 8 == 0] + odd_texts()
    rows = sorted(fingerprint_edits(documents(spark, texts)).collect(), key=lambda r: -r.doc_id)
    for r, after in zip(rows, rows[1:] + rows[:1]):
        text, other = texts[r.doc_id] or "", texts[after.doc_id] or ""
        half = len(text) // 2
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if r.doc_id < 5:
            assert r.near_edited > 0.2 > r.near_next
    assert rows[-4 - 6].fingerprint is not None
    same = {texts[r.doc_id]: r.fingerprint for r in rows}
    assert all(same[texts[r.doc_id]] == r.fingerprint for r in rows)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert [f(empty).count() for f in (near_duplicates, remove_repeats, fingerprint_edits)] == [0, 0, 0]


def test_removing_repeats_shuffles_the_texts_once(spark):
    planning = {"spark.sql.autoBroadcastJoinThreshold": "100k", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in planning}
    try:
        for name, value in planning.items():
            spark.conf.set(name, value)
        rows = remove_repeats(documents(spark, [PASSAGE, PASSAGE, f"x {PASSAGE}"]))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(re.findall(r"ReusedExchange \[slice#\w+, ids#\w+, texts#", plan)) == 1

"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

from contactlake.llm import spelling
from rows import documents, odd_texts


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(words):
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_all_comparisons(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abñ", k=rng.randrange(1, 8))): int(1.5 ** rng.randrange(30)) for _ in range(700)}
    words |= {"a" * 3000: 5, "a" * 2999 + "b": 50, "a" * 3001: 5000}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == plain_variants(words)


def test_long_chains_end_at_their_last_form(spark):
    words = {"a" * (i + 1): 2**i for i in range(40)}
    rows = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.root for r in rows} == {"a" * 40}


def test_counted_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = odd_texts() + ["Straße ÉTÉS Étés x×÷y日本abcde", "STRASSE-Straße"] * 3
    runs = Counter("".join(chr(ord(c) + 32) if c < "[" else c for c in w)
                   for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = spelling.count_words(documents(spark, texts), min_length=4, min_count=3).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 3}


def test_empty_table(spark):
    assert spelling.spelling_variants(spelling.count_words(documents(spark, []))).count() == 0

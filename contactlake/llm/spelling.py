"""Groups spelling variants of a corpus vocabulary: words one edit apart.

Of two such words the shorter gives its two halves and the longer gives the
grams that can equal them. One edit leaves one half whole, and moves it by one
place at most, so equal halves find every pair, and a comparison confirms it.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import slices_by_bytes, stored

HELD_WORDS = 300_000
# Latin-1 bytes: A-Z in lower case, other characters than A-Z, a-z and U+00C0 to U+00FF as blanks.
LETTERS = bytes(b if b >= 0xC0 else ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 for b in range(256))


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text`` of ``docs``.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case. NULL texts hold none. Words shorter than ``min_length`` or
    rarer than ``min_count`` are left out.
    """

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for part in slices_by_bytes(batches):
            for text in part.column("text").to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) > HELD_WORDS:
                yield batch_of(counts)
                counts = Counter()
        yield batch_of(counts)

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    totals = parts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= min_count)


def _half(word: Column, length: Column, second: bool, shift: int = 0) -> Column:
    """Key of the first or second half of a ``length``-letter word, found in ``word`` ``shift`` places further on."""
    half = F.floor(length / 2).cast("int")
    piece = word.substr(half + 1 + shift, length - half) if second else word.substr(F.lit(1 + shift), half)
    return F.xxhash64(length, F.lit(second), piece)


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of words that differ by one inserted, deleted or replaced letter, once.

    ``words`` has unique ``word`` and ``n``; returns ``word, n, near, near_n``
    with ``word`` the shorter, or the smaller of two equally long words.
    """
    word, near, length = F.col("word"), F.col("near"), F.length("word")
    halves = words.select("word", "n", F.posexplode(F.array(_half(word, length, False), _half(word, length, True))))
    # A replaced letter moves nothing; a letter too many moves what follows it by one place.
    grams = F.array(_half(word, length, False), _half(word, length, True),
                    _half(word, length - 1, False), _half(word, length - 1, True, shift=1))
    longer = words.select(word.alias("near"), F.col("n").alias("near_n"), F.explode(grams).alias("col"))
    ordered = (length < F.length(near)) | ((length == F.length(near)) & (word < near))
    # A pair that shares both halves counts by its first half only.
    once = near.startswith(word.substr(F.lit(1), F.floor(length / 2).cast("int"))) == (F.col("pos") == 0)
    found = halves.join(longer, "col").where(ordered & once & (F.levenshtein(word, near, 1) == 1))
    return found.select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it; each turn doubles the steps taken."""
    chains = forms.select("word", F.col("form").alias("root"))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.join(further, "root", "left"), "roots")
        if chains.where("next is not null").isEmpty():
            return chains.select("word", "root")
        chains = chains.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """For each word its near words, the form it is probably a variant of, and that form's last form.

    ``words`` has unique, non-NULL ``word`` and its count ``n``; other columns
    are ignored. Near words differ by one letter. ``form`` is the commonest
    near word (the smallest of equally common ones) if it is at least
    ``times`` as common as the word, else NULL. ``root`` follows forms to the
    last and is the word itself without a form. Also returns ``n``, ``n_near``
    and ``form_n``. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(
        F.struct("word", "n", F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")).alias("best")),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.struct((-F.col("n")).alias("n"), F.col("word").alias("form")).alias("best")),
    ))).select("col.*")
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.n") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(common, F.col("best.form")).alias("form"),
                              F.when(common, -F.col("best.n")).alias("form_n")), "near_words")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n",
    )

"""Finds texts that share most of their word runs: an exact Jaccard join behind a MinHash LSH forest.

Every text gets one short signature per tree of the forest. Texts whose
signatures begin alike become candidates; the prefix compared is shortened
until the wanted share of true links must appear in some tree. Candidates are
gathered into groups, and within these all word runs are compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.groups import connected, in_blocks, runs
from contactlake.llm.tables import map_texts, read_table, stored, texts_of

TREES, LENGTH = 16, 6  # hashes of a signature: LENGTH for each of TREES
BLOCK_TEXTS = 2_048  # signatures compared in one task
BLOCK_GRAMS = 4_000_000  # hashed word runs held by one task
BLOCK_MEMBERS = 8_192  # texts whose word runs are compared in one task

_DROPPED = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def plain_words(text: str) -> bytes:
    """The words in lower case without ASCII punctuation, with one blank between them."""
    return b" ".join(text.lower().encode().translate(None, _DROPPED).split())


def _digest(words: bytes) -> bytes:
    return hashlib.blake2b(words, digest_size=16).digest()


def gram_hashes(words: bytes, gram: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``gram`` words, sorted; a shorter text is one run."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    blanks = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.concatenate([blanks, [len(data)]])
    taken = max(1, len(starts) - gram + 1)
    starts, ends = starts[:taken], ends[min(gram, len(ends)) - 1 :]
    up, down = _powers(len(data) + 1)
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:-1], out=summed[1:])
    mixed = (summed[ends] - summed[starts]) * down[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


class MinHasher:
    """The smallest value of each of many hash functions over a set of 64-bit hashes."""

    CHUNK = 4_096

    def __init__(self, count: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(1, 1 << 63, (count, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        least = None
        for i in range(0, len(hashes), self.CHUNK):
            part = (hashes[None, i : i + self.CHUNK] * self._factors).min(axis=1) >> np.uint64(32)
            least = part if least is None else np.minimum(least, part)
        return least.astype(np.uint32)


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LENGTH) -> int:
    """The longest prefix at which texts of this similarity agree in some tree with probability ``recall``."""
    return next(
        (n for n in range(longest, 1, -1) if 1 - (1 - similarity**n) ** trees >= recall), 1
    )


def _signatures(docs: DataFrame, gram: int) -> DataFrame:
    def make():
        hasher = MinHasher(TREES * LENGTH)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns: list[list] = [[], [], []]
            for text in texts_of(batch):
                words = plain_words(text)
                grams = gram_hashes(words, gram)
                columns[0].append(_digest(words) if words else None)
                columns[1].append(len(grams))
                columns[2].append(hasher(grams).tobytes() if words else None)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary())], ["doc_id", "words", "grams", "signature"])

        return step

    return map_texts(docs, make, "doc_id long, words binary, grams long, signature binary")


class LinkedSets:
    """Sets of linked places; ``roots`` has the smallest place of each one's set.

    Links are merged as they come up and not kept, as their number grows with
    the square of a set.
    """

    def __init__(self, count: int):
        self.roots = np.arange(count)

    def link(self, place: int, others: np.ndarray) -> None:
        """Links ``place`` with all ``others``."""
        own = self.roots[place]
        met = self.roots[others]
        if (met != own).any():
            leads = np.arange(len(self.roots))
            leads[met] = leads[own] = min(own, met.min())
            self.roots = leads[self.roots]


def _pairs(sides: np.ndarray):
    """For each member the range of members it is compared with; sorted by side, every pair comes up once."""
    if sides[0] == 2:
        yield from ((i, i + 1) for i in range(len(sides)))
    else:
        across = int((sides == 0).sum())
        yield from ((i, across) for i in range(across))


def _candidate_links(forest: DataFrame, likely: float) -> DataFrame:
    """Links texts of one forest bucket whose whole signatures agree enough; a tree of links per set."""

    def run(batches):
        for table in runs(batches):
            table = table.sort_by([("side", "ascending"), ("text_id", "ascending")])
            ids, sides = table.column("text_id").to_numpy(), table.column("side").to_numpy()
            rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u4").reshape(len(ids), -1)
            sets = LinkedSets(len(ids))
            for i, start in _pairs(sides):
                sets.link(i, start + np.flatnonzero((rows[start:] == rows[i]).mean(axis=1) >= likely))
            linked = np.flatnonzero(sets.roots != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[sets.roots[linked]])], ["a", "b"])

    return forest.select("group", "side", "text_id", "signature").repartition("group").sortWithinPartitions(
        "group"
    ).mapInArrow(run, "a long, b long")


def compare_sets(sets: list[np.ndarray], sides: np.ndarray, copies: np.ndarray, similarity: float):
    """Links every two sets of word runs that are similar enough, by their ``sides``.

    Returns for each set the smallest place it is linked with, its linked
    texts, and the documents that hold these.
    """
    sizes = np.array([len(s) for s in sets])
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    linked, texts, docs = LinkedSets(len(sets)), np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
    marked = np.zeros(len(distinct), np.int32)
    for i, start in _pairs(sides):
        if start == len(sets):
            continue
        own = places[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[places[starts[start] :]], starts[start:] - starts[start])
        marked[own] = 0
        near = start + np.flatnonzero(shared >= similarity * (sizes[i] + sizes[start:] - shared) - 1e-9)
        texts[i] += len(near)
        docs[i] += copies[near].sum()
        texts[near] += 1
        docs[near] += copies[i]
        linked.link(i, near)
    return linked.roots, texts, docs


def _exact_links(members: DataFrame, similarity: float, gram: int) -> DataFrame:
    """Compares all texts of a group; a row per text with its links and one linked text of smaller place."""
    columns = ("text_id", "side", "copies", "words", "text")

    def run(batches):
        for table in runs(batches):
            own = {  # of repeated ids, the row that stands for the text
                i: (side, n, gram_hashes(words, gram))
                for i, side, n, known, text in zip(*(table.column(c).to_pylist() for c in columns))
                if _digest(words := plain_words(text or "")) == known
            }
            ids = np.array(sorted(own, key=lambda i: (own[i][0], i)))
            sides, copies = (np.array([own[i][c] for i in ids]) for c in (0, 1))
            roots, texts, docs = compare_sets([own[i][2] for i in ids], sides, copies, similarity)
            some = np.flatnonzero(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(ids[roots[some]]), pa.array(texts[some]), pa.array(docs[some])],
                ["a", "b", "texts", "docs"])

    return members.select("group", *columns).repartition("group").sortWithinPartitions(
        "group"
    ).mapInArrow(run, "a long, b long, texts long, docs long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, gram: int = 5, recall: float = 0.999) -> DataFrame:
    """Each document's class of near duplicates and its number of links.

    Two texts are linked if the Jaccard similarity of their distinct runs of
    ``gram`` words is at least ``similarity``; words are compared in lower case
    without ASCII punctuation, and a text of fewer words is one run. ``recall``
    is the least probability that a link at the threshold becomes a candidate.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id; class_id, the smallest doc_id reached over links; text_id, the
    smallest doc_id with the same words; n_links, the other documents linked
    directly, copies included; and n_text_links, the linked texts with other
    words. NULL texts and texts without words are classes of their own.
    """
    signed = stored(_signatures(docs, gram), "signatures")
    texts = stored(
        signed.where("words IS NOT NULL").groupBy("words").agg(
            F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.max("grams").alias("grams"),
            F.max("signature").alias("signature"),
        ), "texts")
    length = prefix_length(similarity, recall)
    keys = [
        F.xxhash64(F.lit(tree), F.substring("signature", 1 + 4 * LENGTH * tree, 4 * length)) for tree in range(TREES)
    ]
    forest = texts.select("text_id", F.explode(F.array(*keys)).alias("bucket"))
    shared = forest.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    dealt = in_blocks(forest.join(shared, "bucket").withColumn("one", F.lit(1)), "bucket", "text_id", "one", BLOCK_TEXTS)
    spread = 4 * (similarity * (1 - similarity) / (TREES * LENGTH)) ** 0.5
    candidates = connected(_candidate_links(dealt.join(texts.select("text_id", "signature"), "text_id"),
                                            similarity - spread))
    share = F.greatest("grams", F.lit(BLOCK_GRAMS // BLOCK_MEMBERS)).alias("share")  # of a block, by runs and by texts
    members = in_blocks(
        candidates.withColumnRenamed("node", "text_id").join(texts.select("text_id", "words", "copies", share), "text_id"),
        "root", "text_id", "share", BLOCK_GRAMS)
    bodies = docs.select(F.col("doc_id").alias("text_id"), F.col("text").cast("string").alias("text"))
    links = stored(_exact_links(members.join(bodies, "text_id"), similarity, gram), "links")
    classes = connected(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    found = (
        texts.select("words", "text_id", "copies")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .join(counts.withColumnRenamed("a", "text_id"), "text_id", "left")
    )
    none = F.lit(0).cast("long")
    return signed.select("doc_id", "words").join(found, "words", "left").select(
        "doc_id", F.coalesce("root", "text_id", "doc_id").alias("class_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("docs", none)).alias("n_links"),
        F.coalesce("texts", none).alias("n_text_links"),
    )


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, tables, "documents"))

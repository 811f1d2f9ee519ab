"""Removes passages that an earlier document already holds, byte by byte.

A passage is repeated if ``length`` bytes of it also start in a document with
a smaller id. Every such window holds an anchor chosen by its content alone,
so equal windows share one. Copies of an earlier text go whole and are left
out of the search. Anchors of a single text are dropped; around the others,
short segments go to the task of their anchor. There a run-length
Burrows-Wheeler index over the distinct segments tells, for each window, the
first document that holds it. Texts travel in slices of about a megabyte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.groups import whole_keys
from contactlake.llm.run_index import RunIndex
from contactlake.llm.tables import read_table, slices_by_bytes, stored, texts_of

GRAM = 16  # bytes of an anchor, a power of two
SLICE_BYTES = 1 << 20  # text that travels in one row
BUCKET_BYTES = 64 << 20  # text whose anchors meet in one task
INDEX_ROWS = 4_000  # segments of one index
_HIGH = np.uint64(0xFFFFFFFF00000000)
_BASE = 0x9E3779B97F4A7C15 | 1


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position on."""
    values = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes, width = values ^ (values >> np.uint64(29)), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    return hashes * np.uint64(0xD6E8FEB86659FD93)


class Anchors:
    """The anchors of some texts: for each its text, code, and first and last window start.

    A window's anchor is its gram with the smallest hash, the leftmost if tied.
    Codes have the hash's upper half, and below it one of ``buckets`` numbers.
    """

    def __init__(self, texts: list[bytes], length: int, buckets: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        self.starts = ends - sizes
        whole = np.repeat(ends, sizes) - np.arange(len(self.data)) >= length  # windows within one text
        windows = np.flatnonzero(whole)
        if not len(windows):
            self.text = self.first = self.last = np.zeros(0, np.int64)
            self.code = np.zeros(0, np.uint64)
            return
        hashes = _gram_hashes(self.data)
        least, width, reach = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), 1, length - GRAM + 1
        while width * 2 <= reach:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if reach > width:
            least = np.minimum(least[: width - reach], least[reach - width :])
        anchor = (least[windows] & ~_HIGH).astype(np.int64)
        at = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)))
        self.first, self.last = windows[at], windows[np.append(at[1:], len(windows)) - 1]
        self.text = np.searchsorted(ends, self.first, "right")
        key = hashes[anchor[at]]
        self.code = (key & _HIGH) | (key & ~_HIGH) % np.uint64(buckets)


def _blobs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of an array of bytes or numbers as binary values."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    picked = values[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    places = pa.py_buffer((offsets * values.dtype.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, places, pa.py_buffer(picked)])


def _stretches(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value of a sorted array starts and ends."""
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)])
    return starts, np.append(starts[1:], len(sorted_values))[: len(starts)]


def _packed(texts: list[bytes]) -> bytes:
    return pa.compress(b"".join(texts), "zstd", asbytes=True)


def _unpacked(packed: bytes, sizes: list[int]) -> list[bytes]:
    data = pa.decompress(packed, sum(sizes), "zstd", asbytes=True)
    ends = np.cumsum(sizes).tolist()
    return [data[end - size : end] for end, size in zip(ends, sizes)]


def _slices(docs: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Rows of about SLICE_BYTES of text: ids, compressed texts with their sizes, digests of the texts, carried columns."""

    def run(batches):
        number = TaskContext.get().partitionId() << 36
        for batch in slices_by_bytes(batches, limit=SLICE_BYTES):
            texts = [t.encode() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([_packed(texts)], pa.binary()), pa.array([[*map(len, texts)]], pa.list_(pa.int64())),
                 pa.array([[xxhash.xxh3_128_digest(t) for t in texts]], pa.list_(pa.binary())),
                 *(pa.ListArray.from_arrays([0, len(texts)], batch.column(c)) for c in carried)],
                ["slice", "ids", "texts", "sizes", "digests", *carried])
            number += 1

    others = "".join(f", `{c}` array<{docs.schema[c].dataType.simpleString()}>" for c in carried)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), *carried).mapInArrow(
        run, "slice long, ids array<long>, texts binary, sizes array<long>, digests array<binary>" + others)


def _copies(slices: DataFrame) -> DataFrame:
    """Per slice the places of texts that equal a text with a smaller id."""
    held = slices.select("slice", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "t")).select("slice", "place", "t.*")
    firsts = held.groupBy("digests").agg(F.min("ids").alias("first"), F.max("ids").alias("last")).where("first < last")
    return held.join(firsts, "digests").where("ids > first").groupBy("slice").agg(F.collect_list("place").alias("copies"))


def _originals(packed: pa.Scalar, sizes: pa.Scalar, copies: pa.Scalar) -> list[bytes]:
    """The texts of a slice, with nothing in the place of copies: what they hold, an earlier text holds too."""
    texts = _unpacked(packed.as_py(), sizes.as_py())
    for place in copies.as_py() or ():
        texts[place] = b""
    return texts


def _shared_anchors(slices: DataFrame, length: int, buckets: int) -> DataFrame:
    """Per slice the codes of anchors that another text holds, too."""

    def entries(batches):
        for batch in batches:
            for number, *texts in zip(*(batch.column(c) for c in ("slice", "texts", "sizes", "copies"))):
                found = Anchors(_originals(*texts), length, buckets)
                order = np.lexsort((found.text, found.code))
                codes, text = found.code[order], found.text[order]
                # A code stays twice if two texts of the slice hold it, else once.
                starts, ends = _stretches(codes)
                several = text[starts] != text[ends - 1]
                codes = np.repeat(codes[starts], 1 + several)
                codes = codes[np.argsort(codes & ~_HIGH, kind="stable")]
                starts, ends = _stretches(codes & ~_HIGH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((codes[starts] & ~_HIGH).astype(np.int64)),
                     pa.array(np.full(len(starts), number.as_py(), np.int64)),
                     _blobs((codes >> np.uint64(32)).astype(np.uint32), starts, ends)], ["bucket", "slice", "codes"])

    def shared(table: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint32)
        sizes = pa.compute.binary_length(table.column("codes")).to_numpy() // 4
        holder = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(codes)
        starts, ends = _stretches(codes[order])
        kept = np.sort(order[np.repeat(ends - starts > 1, ends - starts)])
        bucket = np.uint64(table.column("bucket")[0].as_py())
        starts, ends = _stretches(holder[kept])
        full = (codes[kept].astype(np.uint64) << np.uint64(32)) | bucket
        return pa.table({"slice": table.column("slice").to_numpy()[holder[kept][starts]],
                         "codes": _blobs(full, starts, ends)})

    rows = slices.select("slice", "texts", "sizes", "copies").mapInArrow(entries, "bucket long, slice long, codes binary")
    return rows.groupBy("bucket").applyInArrow(shared, "slice long, codes binary").groupBy("slice").agg(
        F.collect_list("codes").alias("codes"))


def _segments(slices: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """The windows around every shared anchor, as one stretch of bytes.

    Equal stretches of a slice are one row with their smallest document and
    all ``spots``: the text's place in the slice, times 2**40, plus the start.
    """

    def run(batches):
        for batch in batches:
            columns = (batch.column(c) for c in ("slice", "ids", "codes", "texts", "sizes", "copies"))
            for number, ids, codes, *texts in zip(*columns):
                if not codes.is_valid:
                    continue
                found = Anchors(_originals(*texts), length, buckets)
                wanted = np.isin(found.code, np.frombuffer(b"".join(codes.as_py()), np.uint64))
                text, first = found.text[wanted], found.first[wanted]
                parts = _blobs(found.data, first, found.last[wanted] + length)
                same = pa.compute.dictionary_encode(parts)
                docs = np.array(ids.as_py(), np.int64)[text]
                order = np.lexsort((docs, same.indices.to_numpy()))
                starts, ends = _stretches(same.indices.to_numpy()[order])
                spots = (text << 40) + first - found.starts[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.code[wanted][order][starts].view(np.int64)), same.dictionary,
                     pa.array(docs[order][starts]), pa.array(np.full(len(starts), number.as_py())),
                     _blobs(spots[order], starts, ends)], ["code", "segment", "doc_id", "slice", "spots"])

    return slices.join(shared, "slice", "left").mapInArrow(
        run, "code long, segment binary, doc_id long, slice long, spots binary")


def _first_holders(segments: DataFrame, length: int) -> DataFrame:
    """Per spot list the first document that holds each window, where an earlier one than the spot's may."""

    def holders(table: pa.Table) -> pa.RecordBatch:
        same = pa.compute.dictionary_encode(table.column("segment").combine_chunks())
        kind, docs = same.indices.to_numpy(), table.column("doc_id").to_numpy()
        first = np.full(len(same.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(first, kind, docs)
        sizes = pa.compute.binary_length(same.dictionary).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(same.dictionary.to_pylist()), np.uint8)
        found = RunIndex(data, sizes, first, length).smallest_owners()
        offsets = np.append(0, np.cumsum(sizes - length + 1)).astype(np.int32)
        least = np.minimum.reduceat(found, offsets[:-1])
        spots = table.column("spots").combine_chunks()
        told = np.flatnonzero((least[kind] < docs) | (pa.compute.binary_length(spots).to_numpy() > 8))
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found))
        return pa.RecordBatch.from_arrays(
            [table.column("slice").combine_chunks().take(told), spots.take(told), lists.take(kind[told])],
            ["slice", "spots", "holders"])

    def run(batches):
        for table in whole_keys(batches, "code", INDEX_ROWS):
            yield holders(table)

    return segments.repartition("code").sortWithinPartitions("code").mapInArrow(
        run, "slice long, spots binary, holders array<long>")


def _covered(marks: pa.ListScalar, ids: np.ndarray, sizes: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text of a slice, how many repeated windows cover each byte."""
    ends = np.cumsum(sizes + 1)
    steps = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    if marks.is_valid:
        lists, holders = marks.values.flatten()
        spots = np.frombuffer(b"".join(lists.to_pylist()), np.int64)
        mark = np.repeat(np.arange(len(lists)), pa.compute.binary_length(lists).to_numpy() // 8)
        counts = holders.value_lengths().to_numpy().astype(np.int64)
        firsts, counts = (np.cumsum(counts) - counts)[mark], counts[mark]
        spot = np.repeat(np.arange(len(spots)), counts)
        window = np.arange(len(spot)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = (spots >> 40)[spot]
        earlier = holders.flatten().to_numpy()[firsts[spot] + window] < ids[place]
        at = ((ends - sizes - 1)[place] + (spots & (1 << 40) - 1)[spot] + window)[earlier]
        steps += np.bincount(at, minlength=len(steps)) - np.bincount(at + length, minlength=len(steps))
    depth = np.cumsum(steps)
    return [depth[end - size - 1 : end - 1] for end, size in zip(ends.tolist(), sizes.tolist())]


def remove_repeats(docs: DataFrame, length: int = 50, carried: tuple[str, ...] = ()) -> DataFrame:
    """Cuts every byte of a text that lies in ``length`` bytes which a smaller doc_id also holds.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8; of the other columns,
    those in ``carried`` are returned with their row. Matches lie within one document, may overlap, and are judged on
    the texts as given. NULL texts count as empty. Rows with the same id and
    text are cut alike: neither is earlier. ``length`` is more than GRAM. Returns
    doc_id; n_bytes; ``removed``, the cut stretches as (start, end); and
    ``kept``, the remaining bytes, which may end within a character.
    """
    slices = stored(_slices(docs, carried), "slices")
    size = slices.select(F.sum(F.expr("aggregate(sizes, 0L, (n, size) -> n + size)"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    copies = stored(_copies(slices), "copies")
    # Both joins by slice take these same columns, so Spark shuffles the texts once for both.
    originals = slices.join(copies, "slice", "left").select("slice", "ids", "texts", "sizes", "copies", *carried)
    segments = _segments(originals, _shared_anchors(originals, length, buckets), length, buckets)
    marks = _first_holders(segments, length).groupBy("slice").agg(
        F.collect_list(F.struct("spots", "holders")).alias("marks"))

    def cut(batches):
        for batch in batches:
            others = zip(*(batch.column(c) for c in carried)) if carried else [()] * len(batch)
            rows = batch.drop_columns(["marks", *carried]).to_pylist()
            for marks, row, other in zip(batch.column("marks"), rows, others):
                texts = _unpacked(row["texts"], row["sizes"])
                covered = _covered(marks, np.array(row["ids"], np.int64), np.array(row["sizes"], np.int64), length)
                copies_here, columns = set(row["copies"] or ()), [[], []]
                for place, (text, steps) in enumerate(zip(texts, covered)):
                    gone = steps > 0
                    if place in copies_here and len(text) >= length:
                        gone[:] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                    columns[0].append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    columns[1].append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["sizes"], pa.int64()),
                     pa.array(columns[0], pa.list_(span)), pa.array(columns[1], pa.binary()),
                     *(values.values for values in other)],
                    ["doc_id", "n_bytes", "removed", "kept", *carried])

    others = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return originals.join(marks, "slice", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary" + others)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What each document repeats of earlier ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes",
        F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

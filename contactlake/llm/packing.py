"""Packs tokenised documents into fixed-length training sequences.

Bounded-space best fit: every partition keeps a fixed number of open windows.
A piece goes to the open window it fits most tightly; when it fits none, the
fullest window is topped up with the head of the piece and emitted. Windows
still open at the end of a partition are merged in a second, much smaller pass.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.byte_pairs import BytePairCodec
from contactlake.llm.tables import read_table, slices_by_bytes, stored, texts_of
from contactlake.llm.vocabulary import SPLIT_PATTERN, read_byte_level_json
from contactlake.llm.wordcache import WordCache

COLUMNS = (
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
)
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")
ID_BYTES = 4


class OpenWindows:
    """At most ``count`` partly filled windows of ``size`` tokens; full ones come out of ``add``.

    A piece is (doc_id, start, doc_tokens, ids), ids as little-endian 32-bit integers.
    """

    def __init__(self, size: int, count: int):
        self.size, self.count = size, count
        self.open: list[list] = []  # [tokens held, pieces]

    def add(self, piece: tuple):
        """Places the piece; yields every window this fills."""
        doc, start, total, ids = piece
        while ids:
            length = len(ids) // ID_BYTES
            if length >= self.size:
                yield [(doc, start, total, ids[: self.size * ID_BYTES])]
                taken = self.size
            else:
                best = max((w for w in self.open if w[0] + length <= self.size), key=lambda w: w[0], default=None)
                if best is None and len(self.open) < self.count:
                    best = [0, []]
                    self.open.append(best)
                if best is None:
                    best = max(self.open, key=lambda w: w[0])
                taken = min(length, self.size - best[0])
                best[0] += taken
                best[1].append((doc, start, total, ids[: taken * ID_BYTES]))
                if best[0] == self.size:
                    self.open.remove(best)
                    yield best[1]
            start, ids = start + taken, ids[taken * ID_BYTES :]


def _rows(windows: list[tuple[int, list]], keep_ids: bool) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in COLUMNS]
    for number, pieces in windows:
        offset = 0
        for doc, start, total, ids in pieces:
            length = len(ids) // ID_BYTES
            row = (doc, start, length, zlib.crc32(ids), total, number, offset, ids if keep_ids else None)
            for column, value in zip(columns, row):
                column.append(value)
            offset += length
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, COLUMNS)], [n for n, _ in COLUMNS])


class PartEncoder:
    """Encodes word parts to their ids as bytes; special strings count as their own token.

    Parts that begin with one blank or line break and go on with a word are
    joined and encoded together, as no token spans two of them. Very long
    parts overflow the encoder's split pattern and go to the heap encoder.
    """

    JOINED, LONG = 1 << 16, 10_000

    def __init__(self, path: str):
        ranks, special = read_byte_level_json(path)
        self._model = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._ranks, self._special, self._codec = ranks, special, None
        self._has_special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self._sizes = np.zeros(self._model.max_token_value + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def _one(self, part: str) -> bytes:
        if len(part) <= self.LONG:
            return self._model.encode_to_numpy(part, allowed_special="all").astype("<u4").tobytes()
        self._codec = self._codec or BytePairCodec(self._ranks)
        ids, start = [], 0
        while found := self._has_special(part, start):
            ids += [*self._codec.encode(part[start : found.start()]), self._special[found.group()]]
            start = found.end()
        return np.array(ids + self._codec.encode(part[start:]), "<u4").tobytes()

    def _joined(self, parts: list[str]) -> list[bytes]:
        ids = self._model.encode_to_numpy("".join(parts), disallowed_special=())
        ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(p.encode()) for p in parts])) + 1
        ends, ids = (ends * ID_BYTES).tolist(), ids.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def __call__(self, parts: list[str]) -> list[bytes]:
        out, batch, held = [b""] * len(parts), [], 0
        for i, part in enumerate(parts):
            plain = 1 < len(part) <= self.LONG and part[0].isspace() and not part[1].isspace()
            if not plain or self._has_special(part):
                out[i] = self._one(part)
                continue
            batch.append(i)
            held += len(part)
            if held > self.JOINED:
                for j, ids in zip(batch, self._joined([parts[j] for j in batch])):
                    out[j] = ids
                batch, held = [], 0
        for j, ids in zip(batch, self._joined([parts[j] for j in batch]) if batch else ()):
            out[j] = ids
        return out


def _first_pass(tokenizer: str, end_id: int, size: int, count: int):
    def run(batches):
        cache = WordCache(PartEncoder(tokenizer))
        end = end_id.to_bytes(ID_BYTES, "little")
        windows, number = OpenWindows(size, count), TaskContext.get().partitionId() << 36
        for batch in slices_by_bytes(batches):
            full = []
            for doc, parts in zip(batch.column("doc_id").to_pylist(), cache.values(texts_of(batch))):
                ids = b"".join(parts) + end
                for pieces in windows.add((doc, 0, len(ids) // ID_BYTES, ids)):
                    full.append((number, pieces))
                    number += 1
            yield _rows(full, keep_ids=False)
        yield _rows([(number + i, pieces) for i, (_, pieces) in enumerate(windows.open)], keep_ids=True)

    return run


def _powers_of_two(pieces: list[tuple], length: int):
    """Cuts a partly filled window into sequences whose lengths are powers of two, which need no padding."""
    rest = list(pieces)
    for part in (1 << b for b in reversed(range(length.bit_length())) if length >> b & 1):
        out = []
        while part:
            doc, start, total, ids = rest.pop(0)
            taken = min(part, len(ids) // ID_BYTES)
            out.append((doc, start, total, ids[: taken * ID_BYTES]))
            if len(ids) > taken * ID_BYTES:
                rest.insert(0, (doc, start + taken, total, ids[taken * ID_BYTES :]))
            part -= taken
        yield out


def _merge_pass(size: int):
    def run(batches):
        windows, number = OpenWindows(size, 1), (1 << 62) + (TaskContext.get().partitionId() << 36)
        for batch in batches:
            full = []
            for row in batch.to_pylist():
                for pieces in windows.add((row["doc_id"], row["start"], row["doc_tokens"], row["ids"])):
                    full.append((number, pieces))
                    number += 1
            yield _rows(full, keep_ids=False)
        for length, pieces in windows.open:
            yield _rows([(number + i, p) for i, p in enumerate(_powers_of_two(pieces, length))], keep_ids=False)

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, windows: int = 32, merge_windows: int = 4096
) -> DataFrame:
    """Packs every text of ``docs`` into sequences of at most ``size`` tokens; one row per piece.

    A document is the tokens of its text and ``end_id``; NULL and empty texts
    are ``end_id`` alone, and repeated rows are packed again. Each token lies
    in one piece. Rows hold ``doc_id``, the piece's ``start`` in its document,
    its ``length``, the CRC-32 of its ids (little-endian unsigned 32-bit), the
    document's ``doc_tokens``, and its ``offset`` in ``sequence_id``. All
    sequences are full but at most one per merge task (about ``merge_windows``
    open windows each), which is cut into powers of two. An empty table gives
    no rows. ``tokenizer`` is a byte-level BPE ``.json`` file.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = stored(texts.mapInArrow(_first_pass(tokenizer, end_id, size, windows), SCHEMA), "packing")
    left = packed.where(F.col("ids").isNotNull())
    open_windows = left.agg(F.count_distinct("sequence_id")).first()[0]
    merged = (
        left.repartition(max(1, -(-open_windows // merge_windows)), "sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(_merge_pass(size), SCHEMA)
    )
    return packed.where(F.col("ids").isNull()).unionByName(merged).drop("ids")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 1,024 tokens from every document."""
    return pack_documents(read_table(spark, tables, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")

"""Byte-level BPE encoding and decoding with a two-tier lookup.

A word that is itself a token is found by one probe of a minimal perfect
hash. The rest are merged from bytes: a heap holds the mergeable pairs and
links between neighbours make each merge a constant number of steps.
"""

from __future__ import annotations

import hashlib
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from contactlake.llm.tables import map_texts, read_table, texts_of
from contactlake.llm.vocabulary import SPLIT_PATTERN, read_ranks
from contactlake.llm.wordcache import WordCache

_MIX = 0x9E3779B97F4A7C15
_SPREAD = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def _slot(key_hash: int, shift: int, slots: int) -> int:
    return ((key_hash ^ (shift * _MIX & _MASK)) * _SPREAD & _MASK) // (1 << 32) % slots


def _slots_tried(hashes: np.ndarray, shifts: np.ndarray, slots: int) -> np.ndarray:
    """``_slot`` for every hash and shift; 64-bit products wrap by themselves."""
    mixed = (hashes ^ shifts * np.uint64(_MIX)) * np.uint64(_SPREAD)
    return (mixed >> np.uint64(32)) % np.uint64(slots)


class PerfectHash:
    """A minimal perfect hash from tokens to ids: n slots for n tokens, each found with one probe.

    Tokens fall into small buckets; from the largest on, each bucket takes the
    first shift that sends all its tokens to free slots.
    """

    BUCKET = 4
    TRIES = np.arange(512, dtype=np.uint64)

    def __init__(self, ids: dict[bytes, int]):
        slots = len(ids)
        self.buckets = max(1, slots // self.BUCKET)
        groups: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for token in ids:
            groups[xxhash.xxh3_64_intdigest(token) % self.buckets].append(token)
        self.shifts = [0] * self.buckets
        self.tokens: list[bytes] = [b""] * slots
        free = np.ones(slots, bool)
        for b in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            if not groups[b]:
                break
            hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in groups[b]], np.uint64)[:, None]
            first = 0
            while True:
                found = _slots_tried(hashes, self.TRIES + np.uint64(first), slots)
                ordered = np.sort(found, axis=0)
                good = free[found].all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
                if good.any():
                    break
                first += len(self.TRIES)
            self.shifts[b] = first + int(good.argmax())
            for slot, t in zip(found[:, good.argmax()].tolist(), groups[b]):
                self.tokens[slot], free[slot] = t, False
        self.ids = [ids[t] for t in self.tokens]

    def get(self, word: bytes) -> int | None:
        if not self.tokens:
            return None
        h = xxhash.xxh3_64_intdigest(word)
        slot = _slot(h, self.shifts[h % self.buckets], len(self.tokens))
        return self.ids[slot] if self.tokens[slot] == word else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``word``: the pair of neighbours with the lowest rank merges first, the leftmost if tied."""
    end = len(word)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))  # a part spans [i, after[i])
    pairs = [(r, i, i + 1, i + 2) for i in range(end - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, left, right, stop = heappop(pairs)
        if after[left] != right or after[right] != stop:
            continue  # one of the two has merged since
        after[left], after[right] = stop, -1
        if stop < end:
            before[stop] = left
            if (r := ranks.get(word[left : after[stop]])) is not None:
                heappush(pairs, (r, left, stop, after[stop]))
        if (first := before[left]) >= 0 and (r := ranks.get(word[first:stop])) is not None:
            heappush(pairs, (r, first, left, stop))
    ids, i = [], 0
    while i < end:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return ids


class BytePairCodec:
    """Encodes and decodes texts by a rank table; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int], words: PerfectHash | None = None, pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks, self.words = ranks, words or PerfectHash(ranks)
        self._split = regex.compile(pattern).findall
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._sizes) - self._sizes

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in map(str.encode, self._split(text)):
            known = self.words.get(word)
            ids += merge_bytes(word, self.ranks) if known is None else (known,)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self._sizes[ids]
        shift = self._starts[ids] - (np.cumsum(sizes) - sizes)
        return self._bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encodes each text, decodes the ids again, and returns counts and digests of both.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. NULL and
    empty texts have no ids and the digests of no bytes. Repeated rows each
    get a row. ``rank_file`` holds a base64 token and its rank on each line;
    it is read once, and its tables go to every executor.
    """
    ranks = read_ranks(rank_file)
    words = PerfectHash(ranks)

    def make():
        codec = BytePairCodec(ranks, words)
        cache = WordCache(lambda parts: [np.array(codec.encode(p), "<u4").tobytes() for p in parts])

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, digests, decoded = [], [], []
            for parts in cache.values(texts_of(batch)):
                ids = b"".join(parts)
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(np.frombuffer(ids, "<u4"))).hexdigest())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return step

    return map_texts(docs, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded by the multilingual vocabulary."""
    return encode_and_decode(
        read_table(spark, tables, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )

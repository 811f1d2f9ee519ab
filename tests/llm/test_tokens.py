"""Token counts, byte-pair codes and packing against the tokeniser libraries."""

import functools
import hashlib
import struct
import zlib

import pytest

from contactlake.llm.byte_pairs import PerfectHash, encode_and_decode
from contactlake.llm.packing import PartEncoder, pack_documents
from contactlake.llm.token_counts import count_tokens
from contactlake.llm.vocabulary import SPLIT_PATTERN, read_ranks
from rows import documents, odd_texts


@pytest.fixture(scope="module")
def library(tokenizers_dir):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    return functools.cache(lambda text: model.encode(text or "", add_special_tokens=False).ids)


def test_counts_match_the_library(spark, tokenizers_dir, library):
    texts = odd_texts()
    rows = count_tokens(documents(spark, texts), f"{tokenizers_dir}/byte_bpe_50k.json", limit=20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), len(library(t)), len(library(t)) > 20) for i, t in enumerate(texts)
    }


def test_counts_by_other_vocabularies(spark, tokenizers_dir):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers_dir}/piece_bpe_32k.model")
    texts = ["plain words here", "", None, "  two  blanks"]
    rows = count_tokens(documents(spark, texts), f"{tokenizers_dir}/piece_bpe_32k.model").collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_codes_match_the_library_and_decode(spark, tokenizers_dir):
    import tiktoken

    path = f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"
    model = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = odd_texts()
    for r in encode_and_decode(documents(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        ids = model.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_perfect_hash_is_minimal():
    ids = {f"token{i}".encode(): i for i in range(3_000)}
    table = PerfectHash(ids)
    assert len(table.tokens) == len(ids)
    assert all(table.get(t) == i for t, i in ids.items())
    assert table.get(b"other") is None


def test_every_token_is_packed_once(spark, tokenizers_dir, library):
    texts = odd_texts() * 3
    rows = pack_documents(documents(spark, texts), f"{tokenizers_dir}/byte_bpe_50k.json", size=256, windows=3).collect()
    sequences, pieces = {}, {}
    for r in rows:
        ids = [*library(texts[r.doc_id]), 0][r.start : r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(struct.pack(f"<{r.length}I", *ids)) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for parts in [*sequences.values(), *pieces.values()]:
        assert [start for start, _ in sorted(parts)] == [sum(n for s, n in parts if s < start) for start, _ in sorted(parts)]
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(library(t)) + 1 for i, t in enumerate(texts)}
    totals = [sum(n for _, n in parts) for parts in sequences.values()]
    assert all(t <= 256 and t & (t - 1) == 0 for t in totals)


def test_empty_tables(spark, tokenizers_dir):
    empty = documents(spark, [])
    assert count_tokens(empty, f"{tokenizers_dir}/byte_bpe_50k.json").count() == 0
    assert pack_documents(empty, f"{tokenizers_dir}/byte_bpe_50k.json").count() == 0


def test_very_long_runs_are_encoded_as_the_library_does(tokenizers_dir, library):
    encode = PartEncoder(f"{tokenizers_dir}/byte_bpe_50k.json")
    parts = ["a" + " " * 200_000 + "b", "\n" * 100_000, " word", "\nword", " <|endoftext|>", "é" * 20_000 + "<|endoftext|>é", " ", "\n"]
    assert [list(struct.unpack(f"<{len(v) // 4}I", v)) for v in encode(parts)] == [library(p) for p in parts]

"""Token counts of whole texts, without keeping the tokens.

Each Arrow batch is cut by bytes, long texts are split where no token can
span the cut, and only lengths leave the Python workers.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from contactlake.llm.tables import map_texts, read_table, texts_of
from contactlake.llm.wordcache import WordCache

ENCODE_BYTES = 1 << 18


def _batches_by_bytes(parts: list[str]):
    batch, held = [], 0
    for part in parts:
        if batch and held + len(part) > ENCODE_BYTES:
            yield batch
            batch, held = [], 0
        batch.append(part)
        held += len(part)
    if batch:
        yield batch


def _length_encoder(path: str):
    """A function from texts to their numbers of tokens, as the library for the file's type gives them."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_file(path)

    def lengths(texts: list[str]) -> list[int]:
        return [len(e) for b in _batches_by_bytes(texts) for e in model.encode_batch_fast(b, add_special_tokens=False)]

    byte_level = model.normalizer is None and isinstance(model.pre_tokenizer, pre_tokenizers.ByteLevel)
    return lengths, byte_level and not model.pre_tokenizer.add_prefix_space


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. NULL and
    empty texts have 0 bytes and 0 tokens. Repeated rows each get a row.
    ``tokenizer`` is a file every executor can open: ``.json`` for tokenizers,
    ``.model`` for sentencepiece. No begin, end or other special tokens are
    added. Texts are split only for byte-level files, whose tokens never cross
    a word boundary; others are encoded whole.
    """

    def make():
        lengths, splittable = _length_encoder(tokenizer)
        cache = WordCache(lengths)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = texts_of(batch)
            counts = [sum(v) for v in cache.values(texts)] if splittable else lengths(texts)
            sizes = [len(t.encode()) for t in texts]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

        return step

    return map_texts(docs, make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document by the byte-level vocabulary."""
    return count_tokens(read_table(spark, tables, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")

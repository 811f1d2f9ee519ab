"""Reads byte-level BPE vocabularies for the encoders."""

from __future__ import annotations

import base64
import json

# Splits a text into the parts within which byte pairs merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if visible, else one from 256 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_byte_level_json(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(token bytes to id, special string to id) of a byte-level BPE file whose ids follow its merge order."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids don't follow the order of the merges")
    return {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}, special

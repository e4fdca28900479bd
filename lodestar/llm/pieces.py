"""Byte-level BPE over Arrow batches, merging each distinct word once.

Texts are cut before spaces that begin a word, where the tokenizer's own split
always cuts too. The distinct pieces of a batch are encoded once and the ids of
the texts are gathered from them, so the ids are those of whole texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from lodestar.llm.words import text_bytes

BATCH_BYTES = 4 << 20

# The published split pattern of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes after a space before which a text isn't cut: white space, lead bytes of
# wide spaces, and the start of special tokens such as <|endoftext|>.
_NO_CUT = np.zeros(256, dtype=bool)
_NO_CUT[:33] = True
_NO_CUT[[0x3C, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON file as text, from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as code points from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merges and ids of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in symbols for c in token)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token in special:
            ranks.pop(token.encode(), None)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)
        spelled = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._spelling = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self._lengths = pc.binary_length(self._spelling).to_numpy()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece of text."""
        return self._encoding.encode(piece.decode("utf-8"), allowed_special="all", disallowed_special=())

    def merge_running(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that each begin a word, and the offset of each piece's
        ids (n + 1 values), found by the length that the ids spell."""
        text, offsets = text_bytes(pieces.cast(pa.large_string()))
        ids = [np.zeros(0, dtype=np.uint32)]
        for start in range(0, len(pieces), 10_000):
            end = min(start + 10_000, len(pieces))
            part = text[offsets[start]:offsets[end]].tobytes().decode("utf-8")
            ids.append(np.array(self._encoding.encode_ordinary(part), dtype=np.uint32))
        ids = np.concatenate(ids)
        spelled = np.cumsum(self._lengths[ids])
        return ids, np.concatenate([[0], np.searchsorted(spelled, offsets[1:]) + 1])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """UTF-8 text of each id sequence; malformed bytes become U+FFFD."""
        joined = self._spelling.take(pa.array(ids))
        data, ends = joined.buffers()[2], np.frombuffer(joined.buffers()[1], dtype=np.int64)[:len(ids) + 1][offsets]
        whole = memoryview(data) if data is not None else memoryview(b"")
        return [str(whole[a:b], "utf-8", "replace").encode() for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    return Vocabulary(tokenizer_json)


def distinct_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the piece at each place, and the offset
    of each text's first place (n + 1 values)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    cut = np.zeros(len(data), dtype=bool)
    cut[:-1] = (data[:-1] == 32) & ~_NO_CUT[data[1:]]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    cut[last] = False  # the next byte belongs to another text
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    places = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = places.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)


def flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values one after another, and the offset of each list (n + 1 values)."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), dtype=np.int64, count=len(lists)))])
    return np.fromiter((i for ids in lists for i in ids), dtype=np.uint32, count=int(offsets[-1])), offsets


def gather(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``which`` one after another, and their offsets."""
    lengths = np.diff(offsets)[which]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(offsets[:-1][which] - ends[:-1], lengths) + np.arange(ends[-1])], ends


def merge_pieces(words: Vocabulary) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """An encoder of distinct pieces that merges every one of them.

    Pieces that begin a word are encoded as one running text, since the split
    parts them again; the others, such as the starts of texts, one by one."""
    def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        running = pc.and_(pc.match_substring_regex(pieces.cast(pa.large_string()), r"^ [!-;=-~\p{L}]"),
                          pc.invert(pc.match_substring(pieces, "<|")))
        joined, joined_ends = words.merge_running(pieces.filter(running))
        single, single_ends = flatten([words.merge(p) for p in pieces.filter(pc.invert(running)).to_pylist()])
        running = running.to_numpy(zero_copy_only=False)
        which = np.where(running, np.cumsum(running) - 1, running.sum() + np.cumsum(~running) - 1)
        return gather(np.concatenate([joined, single]),
                      np.concatenate([joined_ends[:-1], single_ends + len(joined)]), which)
    return encode


def encode_texts(texts: pa.Array, encode_pieces: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another and the offset of each text's ids
    (n + 1 values). A null text has none."""
    pieces, at, firsts = distinct_pieces(texts)
    ids, ends = gather(*encode_pieces(pieces), at)
    return ids, ends[firsts]

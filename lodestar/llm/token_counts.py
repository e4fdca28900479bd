"""Token counts of texts under a byte-level BPE tokenizer, without token ids.

A word starts as one symbol a byte. Its symbols form a linked list, and a heap
holds the adjacent pairs that may merge, by rank and then by place. The lowest
pair is merged again and again; pairs that a merge has broken are skipped when
they come up. A word has as many tokens as symbols less merges. Long words cost
n log n steps, and each distinct word of a batch is counted once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from lodestar.llm.pieces import distinct_pieces, read_tokenizer
from lodestar.llm.token_files import tokenizer_path
from lodestar.llm.words import batches_by_bytes, text_bytes
from lodestar.sources.tables import load_table

TOKEN_LIMIT = 512
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 32


class TokenCounter:
    """Counts tokens by the merges of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._split = ByteLevel(add_prefix_space=spec["pre_tokenizer"]["add_prefix_space"]).pre_tokenize_str
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a text. A special token's string inside it is one token."""
        sections = self._special.split(text)
        return len(sections) - 1 + sum(self._count_word(word) for section in sections if section
                                       for word, _ in self._split(section))

    def _count_word(self, symbols: str) -> int:
        known = self._known.get(symbols)
        if known is None:
            known = self.merged_length(symbols)
            if len(symbols) <= LONGEST_REMEMBERED:
                if len(self._known) >= REMEMBERED_WORDS:
                    self._known.clear()
                self._known[symbols] = known
        return known

    def merged_length(self, symbols: str) -> int:
        """Symbols left of one word when no adjacent pair can merge any more."""
        ranks, end = self._ranks, len(symbols)
        parts = list(symbols)
        right, left = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = right[i]
            if j == end or parts[i] is None or ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has merged with another since
            parts[i] += parts[j]
            parts[j] = None
            right[i] = right[j]
            if right[i] < end:
                left[right[i]] = i
            merges += 1
            for a in (left[i], i):
                if a >= 0 and right[a] < end:
                    rank = ranks.get((parts[a], parts[right[a]]))
                    if rank is not None:
                        heappush(heap, (rank, a))
        return end - merges

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        pieces, at, firsts = distinct_pieces(texts)
        counts = np.fromiter((self.count(p.decode("utf-8")) for p in pieces.to_pylist()), dtype=np.int64, count=len(pieces))
        return np.diff(np.concatenate([[0], np.cumsum(counts[at])])[firsts])


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """The counter, built once per Python worker."""
    return TokenCounter(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each document's whole text, one
    row for each row: UTF-8 bytes, tokens under the byte-level BPE tokenizer file
    ``tokenizer``, and whether there are more than ``limit`` tokens.

    A null or empty text has no bytes and no tokens. Repeated doc_ids keep their
    rows, other columns are ignored, and an empty table gives an empty result."""
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(documents.sparkSession, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                rows = batch.slice(start, end - start)
                tokens = counter.count_all(rows.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_bytes": np.diff(text_bytes(rows.column("text"))[1]),
                    "n_tokens": tokens, "over_limit": tokens > limit})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``count_tokens`` of the ``documents`` table."""
    return count_tokens(load_table(spark, tables_dir, "documents"), tokenizer_path())

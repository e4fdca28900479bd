"""Token ids and files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodestar.llm.lexicon import encode_and_decode, frequent_words
from lodestar.llm.token_files import token_checksums, token_positions, tokenizer_path, write_token_files

PARTS = ["a", "B", " ", "  ", "\n", "'ll", "é", " ", "　", "12", "!", "<", "<|endoftext|>", "日本", " the", "\r\n", "_"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(0, 15))) for _ in range(400)]
    return [None, "", " ", "word " * 20_000, *mixed]


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(os.environ["TOKENIZER_DIR"]))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encode_and_decode(spark, texts, expected):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = encode_and_decode(docs, tokenizer_path(), most=50).orderBy("doc_id").collect()
    assert [r["tokens"] for r in rows] == expected
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert encode_and_decode(docs.limit(0), tokenizer_path()).count() == 0


def test_token_files(spark, tmp_path, texts, expected):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer_path())
    start = 0
    sums = {(r["file"], r["row"]): r["ids_crc32"] for r in token_checksums(spark, path).collect()}
    for row, ids in zip(token_positions(spark, path).orderBy("doc_id").collect(), expected, strict=True):
        ids = [*ids, 0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert sums[row["file"], row["row"]] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_files_follow_their_numbers(spark, tmp_path):
    for number, doc_id in ((99999, 1), (100000, 2), (7, 0)):
        folder = tmp_path / str(number)
        write_token_files(spark.createDataFrame([(doc_id, "a b c")], "doc_id long, text string").coalesce(1), str(folder), tokenizer_path())
        [part] = folder.glob("part-*.parquet")
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / f"part-{number:05d}-{part.name.split('-', 2)[2]}").write_bytes(part.read_bytes())
    rows = token_positions(spark, str(tmp_path / "all")).orderBy("doc_id").collect()
    assert [r["start"] for r in rows] == [0, 4, 8]


def test_only_the_most_frequent_words_are_collected(spark):
    texts = [(" one" * 9 + " two" * 5 + " six" * 5 + " ten" * 2 + " rare",)] * 2
    docs = spark.createDataFrame(texts, "text string")
    assert frequent_words(docs, 3) == [b" one", b" six", b" two"]
    assert b" one" in frequent_words(docs, 2) and len(frequent_words(docs, 2)) <= 2
    assert frequent_words(docs.limit(0), 2) == []

"""Token counts against the tokenizers library."""

import os
import random
import string

from tokenizers import Tokenizer

from lodestar.llm.token_counts import count_tokens
from lodestar.llm.token_files import tokenizer_path

PARTS = ["a", "B", " ", "  ", "\n", "'ll", "é", " ", "　", "12", "!", "<", "<|endoftext|>", "<|end", "日本", " the", "\r\n", "_", "\U0001F600"]


def test_counts_match_the_library(spark):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice(string.ascii_lowercase) for _ in range(n))
    texts = [None, "", " ", "a" * 3000, " " * 5000, letters(20_000), "word " * 20_000, "<|endoftext|>" * 3, letters(40) * 50,
             *(" ".join(letters(rng.randrange(1, 15)) for _ in range(100)) for _ in range(50)),
             *("".join(rng.choice(PARTS) for _ in range(rng.randrange(0, 15))) for _ in range(500))]
    tokenizer = Tokenizer.from_file(tokenizer_path(os.environ["TOKENIZER_DIR"]))
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    want = sorted((i // 2, len((t or "").encode()), n, n > 30) for i, t in enumerate(texts)
                  for n in [len(tokenizer.encode(t or "", add_special_tokens=False).ids)])
    assert sorted(map(tuple, count_tokens(docs, tokenizer_path(), limit=30).collect())) == want
    assert count_tokens(docs.limit(0), tokenizer_path()).count() == 0

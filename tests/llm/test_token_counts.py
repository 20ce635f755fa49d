"""Token counts against the tokenizer library.  All texts are made up."""

from __future__ import annotations

import random

from churnlake.llm.common import tokenizer_json
from churnlake.llm.token_counts import MergeCounter, count_tokens
from tokenizers import Tokenizer


def test_counts_equal_the_library():
    definition, rng = tokenizer_json("byte_bpe_50k.json"), random.Random(7)
    counter, library = MergeCounter(definition), Tokenizer.from_str(definition)
    pieces = ["<|endoftext|>", "<|endof", " the", "'ll", "\n\n ", "  ", "é", "語", "١٢", "😀", "՘", "aaaa", "=" * 9]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) if rng.random() < .5 else chr(rng.choice(
            [rng.randrange(0x250), rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(rng.randrange(20)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_long_piece_takes_a_short_time():
    assert MergeCounter(tokenizer_json("byte_bpe_50k.json")).count("a" * 200_000) == 50_000


def test_odd_rows(spark):
    big, definition = (1 << 60) + 1, tokenizer_json("byte_bpe_50k.json")
    docs = spark.createDataFrame([(big, "three more words", 1), (None, None, 2), (5, "", 3), (5, "é", 4), (5, "é", 4)],
                                 "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, definition, limit=2).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(big, 16, 3, True), (None, 0, 0, False), (5, 0, 0, False), (5, 2, 1, False), (5, 2, 1, False)], key=str)
    assert count_tokens(docs.limit(0), definition, limit=2).count() == 0

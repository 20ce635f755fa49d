"""Count the tokens of whole texts without producing their ids.

Byte-pair merging turns two neighbours into one, so a piece of text has as many
tokens as bytes minus merges.  The merges are found with a heap of adjacent
pairs, lowest rank first, over a linked list of symbols: a piece of n bytes
takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm.common import read, tokenizer_json
from churnlake.llm.word_bpe import byte_alphabet

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Every Unicode version puts these characters into the same classes; texts with
# others are split by the tokenizer's own rule, which is slower.
SETTLED = regex.compile("[\0-ԯ‐-‧、-〩ぁ-ゖァ-ヺ一-龥가-힣]*+")
PIECES_KEPT, LONGEST_KEPT = 200_000, 40


class MergeCounter:
    """Counts tokens with the merges of one byte-level tokenizer definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.rank = {tuple(pair): i for i, pair in enumerate(parts["model"]["merges"])}
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_alphabet().items()})
        names = [regex.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(sorted(names, key=len, reverse=True)) or r"(?!)")
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.known: dict[str, int] = {}

    def merged(self, symbols: list[str]) -> int:
        """How many tokens the symbols become; the list is used up."""
        rank, size = self.rank, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rank]
        heapify(heap)
        merges = 0
        while heap:
            order, i = heappop(heap)
            j = after[i]
            # A pair whose symbols have changed since has another rank, or none.
            if j >= size or rank.get((symbols[i], symbols[j])) != order:
                continue
            merges += 1
            symbols[i], symbols[j] = symbols[i] + symbols[j], ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (new := rank.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := rank.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (new, h))
        return size - merges

    def piece(self, text: str) -> int:
        """The tokens of one piece that the splitting rule cuts out."""
        found = self.known.get(text)
        if found is None:
            found = self.merged(list(text.encode().decode("latin-1").translate(self.letters)))
            if len(text) <= LONGEST_KEPT:
                if len(self.known) >= PIECES_KEPT:
                    self.known.clear()
                self.known[text] = found
        return found

    def plain(self, text: str) -> int:
        """The tokens of a text without special tokens."""
        if SETTLED.fullmatch(text):
            return sum(map(self.piece, PIECE.findall(text)))
        return sum(self.merged(list(letters)) for letters, _ in self.splitter.pre_tokenize_str(text))

    def count(self, text: str) -> int:
        """The tokens of a text; the string of a special token is one token."""
        total, at = 0, 0
        for found in self.special.finditer(text):
            total, at = total + self.plain(text[at:found.start()]) + 1, found.end()
        return total + self.plain(text[at:])


def token_counter(definition: str) -> Callable:
    """A column function from texts to token counts; null counts as empty."""
    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = MergeCounter(definition)
        for batch in texts:
            yield pd.Series([counter.count(text) if text else 0 for text in batch], dtype="int64")

    return count


def count_tokens(docs: DataFrame, definition: str, limit: int) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) to each row; columns of these names are replaced.

    Null text counts as empty: no bytes, no tokens.  Repeated rows and rows with
    null ids stay as they are; an empty table stays empty."""
    return docs.withColumns({
        "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
        "n_tokens": token_counter(definition)("text"),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents, to see which exceed a context of 1,024."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_json("byte_bpe_50k.json"), limit=1024).drop("text")

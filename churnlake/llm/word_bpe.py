"""Byte-pair encoding of whole texts through a prefix trie of their words.

The encoding of a prefix is fixed by its last token: what comes before that
token is the encoding of a shorter prefix.  Words that are new to a task are
visited in sorted order, which is a depth-first walk of their trie; the stack
holds the last token of every prefix on the path, so words that begin alike
share that work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from math import inf

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm.common import in_steps, read, tokenizer_json

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Below U+0300 no characters combine, and lower case needs no context.
COMPOSED = regex.compile("[̀-\U0010ffff]")
WORDS_KEPT, PAIRS_KEPT = 80_000, 300_000  # a few tens of MB in each task
TEXTS_PER_STEP = 256


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it is
    visible Latin-1, otherwise the next free one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words with the merges of one tokenizer definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.halves: dict[str, tuple[int, str, str]] = {}
        for (left, right), i in self.rank.items():
            self.halves.setdefault(left + right, (i, left, right))
        self.longest = max(map(len, self.ids), default=1)
        self.letter = byte_alphabet()
        self.allowed: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that bound the token on one side while it is built, first
        to last, each with the rank of the merge that absorbs it."""
        pieces: list[tuple[str, float]] = [(token, inf)]
        while pieces[-1][0] in self.halves:
            made = self.halves[pieces[-1][0]]
            pieces.append((made[side], made[0]))
        return pieces[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens while or after they form."""
        a, b, i, j = self._edge(left, 2), self._edge(right, 1), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            joined = self.rank.get((x, y), inf)
            if joined < x_until and joined <= y_until:
                return False
            if x_until == y_until == inf:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _last_token(self, path: str, suffix: str, last: list[str]) -> str:
        """The last token of ``path``; ``last`` has those of shorter prefixes."""
        size = len(path)
        for start in range(max(0, size - self.longest), size):
            token = path[start:] + suffix
            if token not in self.ids:
                continue
            if start == 0:
                pair_ok = True
            else:
                pair = (last[start], token)
                pair_ok = self.allowed.get(pair)
                if pair_ok is None:
                    pair_ok = self.allowed[pair] = self._stay_apart(*pair)
            if pair_ok:
                return token
        raise ValueError("the vocabulary lacks a byte of the text")

    def encode(self, words: set[str]) -> dict[str, list[str]]:
        """The tokens of each word."""
        if len(self.allowed) > PAIRS_KEPT:
            self.allowed.clear()
        found: dict[str, list[str]] = {}
        path, last = "", [""]
        spelled = sorted(("".join(map(self.letter.__getitem__, w.encode())), w) for w in words)
        for letters, word in spelled:
            shared = len(os.path.commonprefix((path, letters)))
            del last[shared + 1:]
            for size in range(shared + 1, len(letters)):
                last.append(self._last_token(letters[:size], "", last))
            path = letters[:max(shared, len(letters) - 1)]
            tokens, at = [self._last_token(letters, self.end, last)], len(letters)
            at -= len(tokens[0]) - len(self.end)
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            found[word] = tokens[::-1]
        return found


def normalizer_only(definition: str) -> str:
    """The definition without its vocabulary, which takes 40 MB once loaded."""
    return json.dumps(json.loads(definition) | {
        "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None})


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``token_ids`` (decimal, joined by spaces), ``n_tokens`` and
    ``decoded`` to each row; columns of these names are replaced.

    Null text counts as empty and has no tokens.  Strings of special tokens in
    a text become those tokens.  Repeated rows stay; an empty table stays empty."""
    special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
    cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
    bare = normalizer_only(definition)
    added = {"token_ids": "string", "n_tokens": "long", "decoded": "string"}
    docs = docs.drop(*added).withColumn("_text", F.coalesce("text", F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, normalizer = WordEncoder(definition), Tokenizer.from_str(bare).normalizer
        # Recent words and those of the generation before them.
        known: dict[str, tuple[int, str, str]] = {}
        earlier: dict[str, tuple[int, str, str]] = {}

        def split(text: str) -> list[str]:
            found: list[str] = []
            for i, piece in enumerate(cut.split(text)):
                if i % 2:
                    found.append(piece)
                else:
                    plain = normalizer.normalize_str(piece) if COMPOSED.search(piece) else piece.lower()
                    found += WORD.findall(plain)
            return found

        for rows in in_steps(batches, TEXTS_PER_STEP):
            texts = [split(t) for t in rows.column("_text").to_pylist()]
            if len(known) > WORDS_KEPT:
                known, earlier = {}, known
            new = set().union(*texts).difference(known)
            known.update((word, earlier[word]) for word in new & earlier.keys())
            new.difference_update(known)
            for name in new & special.keys():
                known[name] = (1, str(special[name]), name)
            for word, tokens in encoder.encode(new - special.keys()).items():
                known[word] = (len(tokens), " ".join([str(encoder.ids[t]) for t in tokens]), " ".join(tokens))
            coded = [[known[w] for w in text] for text in texts]
            yield pa.RecordBatch.from_arrays([*rows.drop_columns("_text").columns,
                                              pa.array([" ".join([c[1] for c in text]) for text in coded], pa.string()),
                                              pa.array([sum([c[0] for c in text]) for text in coded], pa.int64()),
                                              pa.array([" ".join([c[2] for c in text]) for text in coded], pa.string())],
                                             [*kept.names, *added])

    kept = docs.drop("_text").schema
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(run, ", ".join(columns + [f"{k} {v}" for k, v in added.items()]))


def word_bpe_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; return token counts and digests."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs.select("doc_id", "text"), tokenizer_json("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

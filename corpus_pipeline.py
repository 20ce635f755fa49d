"""Prepare a document corpus for training, stage by stage.

Low-quality documents and page furniture go, one document of each class of
near copies stays, credentials are masked, sources are mixed to their target
weights, and the texts are encoded.  Each stage is written to the cluster's
shared folder and reread, so lost executors never cost more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import line_quality, mixing, near_copies, secrets, word_bpe
from churnlake.llm.common import read, tokenizer_json, written


def rewrite_texts(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], text: str) -> DataFrame:
    """The rows that ``operator`` keeps, with its column ``text`` as their text.

    All other columns travel in a struct, so theirs and the operator's names
    can't clash; n_chars follows the text where that has changed."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    n_chars = F.when(F.col(text).eqNullSafe(F.col("text")), F.col("others")["n_chars"]) \
        .otherwise(F.char_length(text).cast("long"))
    new = {"text": F.col(text), "n_chars": n_chars}
    return operator(docs.select("doc_id", "source", "text", others)) \
        .select([new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents and, from the others, lines too common on their
    host.  Null and blank texts are rejected; repeated rows share their verdict."""
    return rewrite_texts(docs, lambda d: line_quality.judge_documents(d).filter("kept"), "cleaned")


def near_copy_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies: the one with
    the smallest doc_id, once.  Rows without a doc_id stay."""
    return near_copies.keep_one_of_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials found in each text.  All rows stay; null texts stay null."""
    return rewrite_texts(docs, secrets.scan_secrets, "redacted")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may come up to three times."""
    return mixing.mix_documents(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; keep the ids beside the document's own columns, where
    token_ids and n_tokens are replaced.  Null texts have no tokens."""
    return word_bpe.encode_and_decode(docs, tokenizer_json("word_bpe_49k.json")).drop("text", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_copy_join),
    ("secret scans", secret_scan),
    ("mixing sources to target weights", source_mixing),
    ("BPE encoding and decoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

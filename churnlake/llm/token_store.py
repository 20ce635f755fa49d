"""Tokenise documents and keep the ids in a compact binary table.

Ids are replaced by their frequency rank over the whole corpus, so frequent
tokens become small numbers, and stored with 1 to 4 bytes each.  The lengths
sit apart in control bytes, four lengths to a byte; a table of 256 rows turns
control bytes back into lengths, so decoding is a few numpy operations.  The
token id of each rank is stored beside the documents: the folder decodes alone.

A byte-level tokenizer always cuts at a space before a word and after a word's
letters, so a stretch between such places has the same ids in any text.  A task
encodes each of them once and joins the ids, which is faster than whole texts.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm.common import in_steps, read, tokenizer_json, written
from churnlake.session import workspace

# Row c: the byte lengths of the four values described by control byte c.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
TEXTS_PER_CALL = 64
# Letters of which every Unicode version says so, then something that none calls a
# letter; or all up to the next space before a character that is no white space.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ"
STRETCH = re.compile(rf" ?+[{LETTERS}]++(?=[\0-@\[-`{{-\x7f]|\Z)| ?+[^ ]*+(?: (?![!-~\w])[^ ]*+)*+")
STRETCHES_KEPT, LONGEST_KEPT = 400_000, 40


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = sum((values >= 1 << bits).astype(np.uint8) for bits in (8, 16, 24))
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    used = np.arange(4) <= extra[:, None] if len(values) else np.zeros((0, 4), bool)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def with_binaries(rows: pa.RecordBatch, **columns: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*rows.columns, *[pa.array(values, pa.binary()) for values in columns.values()]],
        [*rows.schema.names, *columns])


def whole_text_rule(tokenizer: str) -> re.Pattern:
    """Finds something in each text that must be encoded in one piece: one with
    an added token, or any text if the tokenizer does not cut at words."""
    parts = json.loads(tokenizer)
    rule = parts.get("pre_tokenizer") or {}
    if rule.get("type") != "ByteLevel" or not rule.get("use_regex", True) or rule.get("add_prefix_space", True) \
            or any(parts.get(name) for name in ("normalizer", "truncation", "padding")):
        return re.compile("")
    return re.compile("|".join(re.escape(t["content"]) for t in parts.get("added_tokens") or []) or "(?!)")


@lru_cache(maxsize=1)  # a worker keeps it, and what it remembers, for its next tasks
def text_encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit
    integers, which remembers the short stretches that it has seen lately."""
    model, whole = Tokenizer.from_str(tokenizer), whole_text_rule(tokenizer)
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        parts = [[text] if whole.search(text) else STRETCH.findall(text) for text in texts]
        if len(known) > STRETCHES_KEPT:
            known.clear()
        new = list(set(chain.from_iterable(parts)).difference(known))
        for part, found in zip(new, model.encode_batch_fast(new, add_special_tokens=False)):
            known[part] = np.array(found.ids, "<u4").tobytes()
        ids = [b"".join(map(known.__getitem__, p)) for p in parts]
        for part in new:
            if len(part) > LONGEST_KEPT:
                del known[part]
        return ids

    return encode


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every document in ascending doc_id order, written once.

    Each part of the result holds one range of doc_ids; ``before`` counts the
    ids of the part that precede a document."""
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .withColumn("part", F.spark_partition_id())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.  Threads of the tokenizer's own would each keep memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of, before, place = text_encoder(tokenizer), 0, 0
        for rows in in_steps(batches, TEXTS_PER_CALL):
            ids = [np.frombuffer(raw + end, "<u4") for raw in ids_of(rows.column("text").to_pylist())]
            sizes = np.array([len(x) for x in ids])
            yield pa.RecordBatch.from_arrays([
                rows.column("part"), pa.array(np.arange(place, place + len(rows))), rows.column("doc_id"),
                pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                # Two bytes hold most vocabularies; larger ids take four.
                pa.array([(x.astype("<u2") if x.max() < 1 << 16 else x).tobytes() for x in ids], pa.binary())],
                ["part", "place", "doc_id", "before", "n_tokens", "ids"])
            before, place = before + int(sizes.sum()), place + len(rows)

    return written(ordered.mapInArrow(
        encode, "part int, place long, doc_id long, before long, n_tokens long, ids binary"), "token-ids")


def _ids(raw: bytes, count: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // count}").astype("<u4")


def frequency_order(encoded: DataFrame) -> np.ndarray:
    """Token ids by falling corpus frequency (ties by id).  Its length is the
    number of different tokens, which the vocabulary bounds."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for raw, n in zip(batch["ids"], batch["n_tokens"]):
                found = np.bincount(_ids(raw, n), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    counts = encoded.select("ids", "n_tokens").mapInPandas(count, "token long, n long") \
        .groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "token"], ascending=[False, True])["token"].to_numpy(np.uint32)


def write_token_store(docs: DataFrame, tokenizer: str, end_id: int) -> str:
    """Write the store to a new folder and return its path.

    The table ``documents`` has part and place (file order), doc_id, start (ids
    of all documents before), n_tokens, control, data; the table ``tokens`` has
    the token_id of each rank.  Null text counts as empty; documents
    with equal doc_id follow each other by text, null doc_ids come first.
    An empty table gives an empty store.  Other columns are ignored."""
    encoded = encode_documents(docs, tokenizer, end_id)
    by_rank = frequency_order(encoded)
    rank_of = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 0, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_steps(batches, TEXTS_PER_CALL):
            packed = [pack(rank_of[_ids(raw, n)]) for raw, n in zip(
                rows.column("ids").to_pylist(), rows.column("n_tokens").to_pylist())]
            yield with_binaries(rows.drop_columns("ids"), control=[p[0] for p in packed], data=[p[1] for p in packed])

    # One row for each part, so the offsets are a small table.
    offsets = encoded.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    recoded = encoded.mapInArrow(
        recode, "part int, place long, doc_id long, before long, n_tokens long, control binary, data binary")
    store = recoded.join(F.broadcast(offsets), "part").select(
        "part", "place", "doc_id", (F.col("offset") + F.col("before")).alias("start"),
        "n_tokens", "control", "data")
    spark = docs.sparkSession
    folder = workspace(spark, "text", f"token-store-{uuid.uuid4().hex}")
    store.write.parquet(f"{folder}/documents")
    spark.createDataFrame(list(enumerate(by_rank.tolist())), "rank long, token_id long") \
        .coalesce(1).write.parquet(f"{folder}/tokens")
    return folder


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the store in a folder: doc_id, start, n_tokens and the ids as
    little-endian unsigned 32-bit integers."""
    tokens = spark.read.parquet(f"{folder}/tokens").toPandas()  # the vocabulary bounds it
    by_rank = tokens.sort_values("rank")["token_id"].to_numpy(np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_steps(batches, TEXTS_PER_CALL):
            yield with_binaries(rows.select(["doc_id", "start", "n_tokens"]), ids=[
                by_rank[unpack(*packed)].astype("<u4").tobytes()
                for packed in zip(*[rows.column(c).to_pylist() for c in ("control", "data", "n_tokens")])])

    return spark.read.parquet(f"{folder}/documents").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_store_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents, store them, and return from the stored files
    each document's place, length and the checksum of its ids."""
    folder = write_token_store(
        read(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), end_id=2)
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

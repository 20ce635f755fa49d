"""The corpus pipeline on a small table.  Its texts and credentials are made up."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from churnlake.llm.common import tokenizer_json, written
from tokenizers import Tokenizer

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, n_words string, cleaned int, "
          "secret_spans string, others string, key string")


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def stages(spark):
    """The table after each stage; some of its columns are named like an operator's."""
    texts = {i: prose(i) for i in range(30)}
    texts |= {i: f"{prose(i)}\nfollow us today\r" for i in range(30, 60)}
    texts |= {60: texts[1], 61: texts[2] + " more", 62: f"{prose(62)} password=hunter22", 63: "too short", 64: None, 65: ""}
    rows = [(i, t, "en", "web", len(t or ""), f"n{i}", i, f"s{i}", f"o{i}", f"k{i}") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    tables = {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = tables[name] = written(stage(spark, docs, ""), "stage")
    return {name: table.collect() for name, table in tables.items()}


def test_decisions_take_effect(stages):
    rules, copies, scanned, mixed, _ = [stages[name] for name, _ in corpus_pipeline.STAGES]
    assert {r.doc_id for r in rules} == set(range(63))
    assert [r.doc_id for r in rules if "follow us" in r.text] == [30]
    assert sorted(r.doc_id for r in copies) == [*range(60), 62]
    assert [r.text for r in scanned if r.doc_id == 62] == [f"{prose(62)} <ASSIGN>"]
    assert sorted(r.doc_id for r in mixed) == sorted(r.doc_id for r in scanned)  # one source fills its own target


def test_other_columns_stay(stages):
    for name, _ in corpus_pipeline.STAGES[:4]:
        for r in stages[name]:
            i = r.doc_id
            assert r[2:4] == ("en", "web") and r[5:] == (f"n{i}", i, f"s{i}", f"o{i}", f"k{i}")
            assert r.n_chars == len(r.text)


def test_last_stage_encodes_the_mixed_texts(stages):
    model = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    mixed = {r.doc_id: r.text for r in stages["mixing sources to target weights"]}
    coded = stages["BPE encoding and decoding"]
    assert len(coded) == len(mixed)
    for row in coded:
        assert row.token_ids == " ".join(map(str, model.encode(mixed[row.doc_id], add_special_tokens=False).ids))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0

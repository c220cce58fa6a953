"""The whole preparation of a small corpus. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, row_key string, size int"  # the last two clash with inner names


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) + "." * (rng.random() < 0.1) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark):
    """The documents and what each stage leaves of them."""
    rng = random.Random(8)
    clean = {i: text(rng, rng.randint(150, 400)) for i in range(200)}
    texts = clean | {1000 + i: clean[i].replace(" ", "\n") for i in range(20)}  # exact copies apart from white space
    texts |= {2000 + i: clean[i] + " end" for i in range(20, 40)}
    texts |= {3000 + i: text(rng, 150).replace(" ", "### ") for i in range(12)} | {4000: None, 4001: "", 4002: "too short"}
    rows = [(i, t, "en", f"s{i % 3}" if i % 10 else None, len(t or ""), "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[50]], SCHEMA)
    found = [docs.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), name.replace(" ", "-"))
        found.append(docs.toPandas())
    return clean, found


def test_each_stage_keeps_what_it_should(stages):
    clean, (docs, good, single, apart, mixed, packed) = stages
    assert all(list(x.columns) == list(docs.columns) for x in (good, single, apart, mixed))
    assert not set(good.doc_id) & {*range(3000, 3012), 4000, 4001, 4002}
    assert len(set(clean) & set(good.doc_id)) >= 0.97 * len(clean)
    assert single.text.map(lambda t: "".join(t.split())).is_unique and len(single) == good.text.map(lambda t: "".join(t.split())).nunique()
    assert set(apart.doc_id) <= set(single.doc_id)
    assert len(set(clean) & set(apart.doc_id) | {i - 2000 for i in apart.doc_id if 2000 <= i < 3000}) >= 0.95 * len(clean)
    assert set(mixed.doc_id) <= set(apart.doc_id) and mixed.doc_id.value_counts().max() == 2
    sizes = [x.text.map(lambda t: len(t.split())).sum() for x in (apart, mixed)]
    assert sizes[1] == pytest.approx(1.5 * sizes[0], rel=0.05)


def test_sequences_hold_every_token_of_the_mixture(stages):
    mixed, packed = stages[1][-2:]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packed.length.sum() == sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in mixed.text)
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), name.replace(" ", "-"))
    assert docs.count() == 0

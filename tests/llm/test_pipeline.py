"""The corpus pipeline over a small folder of delivered tables with odd rows."""

from __future__ import annotations

import base64
import os

import pytest

import corpus_pipeline
from gamemart.llm.tables import read_corpus_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def stages(spark):
    """The documents before and after each stage."""
    docs, seen = read_corpus_table(spark, sf_dir("odd"), "documents"), []
    for name, function in corpus_pipeline.STAGES:
        after = corpus_pipeline.stage(function(spark, docs, sf_dir("odd")), "tested_stage")
        seen.append((name, docs, after))
        docs = after
    return {name: (before, after) for name, before, after in seen}


def test_stages_keep_the_columns_and_drop_what_they_reject(stages):
    *filters, last = stages.values()
    for before, after in filters:
        assert after.columns == before.columns and 0 < after.count() <= before.count()
        assert after.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
    before, after = stages["line dedup"]
    assert after.count() == before.count() and after.select("text").exceptAll(before.select("text")).count() > 0
    assert last[1].count() == last[0].count()


def test_token_ids_decode_to_the_texts_that_are_left(stages):
    texts, encoded = stages["byte-level BPE encoding"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
    want = sorted((r["doc_id"] is None, r["doc_id"], (r["text"] or "").encode()) for r in texts.collect())
    decode = lambda ids: b"".join(pieces[int(i)] for i in ids.split())
    assert sorted((r["doc_id"] is None, r["doc_id"], decode(r["token_ids"])) for r in encoded.collect()) == want

"""Sequence packing, spelling variants and vector codes against plain Python versions, on invented rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gamemart.llm import sequence_packing, spelling_variants, vector_codes


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")]


def test_packed_sequences_hold_every_document(spark, files):
    texts = [None, "", " ", "one two", "<|endoftext|> is text here", " " * 120_000, "é\n\nü " * 700, *[f"word{i} " * (7 * i % 90) for i in range(80)], "one two"]
    # clashing names and a repeated row
    docs = spark.createDataFrame([(min(i, len(texts) - 2), t, "own", None) for i, t in enumerate(texts)], "doc_id int, text string, piece string, _group string")
    pieces = sequence_packing.token_pieces(docs, *files, capacity=64)
    assert pieces.columns == ["doc_id", "_group", "piece", "start", "length", "ids"]
    packed = sequence_packing.pack_pieces(pieces, ["doc_id", "piece"], capacity=64)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(files[1])
    tokenizer.encode_special_tokens = True
    want = [(*tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for t in texts]
    ids = lambda r: tuple(np.frombuffer(r["ids"], "<u4").tolist())
    for doc in range(len(texts) - 2):
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert sum(map(ids, own), ()) == want[doc]
        assert all(r["length"] == 64 for r in own[1:]) and [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))] and sum(r["length"] for r in own) <= 64
    whole = sequence_packing.packed_sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == 4 * sum(map(len, want)) and sum(r["n_pieces"] for r in whole) == len(rows)


def test_packing_wastes_little():
    lengths = np.random.default_rng(3).lognormal(6, 1, 4000).astype(np.int64).clip(1, 2048)
    found = sequence_packing.pack_lengths(lengths, 2048)
    assert np.bincount(found, weights=lengths).max() <= 2048 and len(np.unique(found)) == found.max() + 1
    assert found.max() + 1 <= 1.01 * math.ceil(lengths.sum() / 2048)


def test_a_piece_goes_where_the_squares_grow_least():
    gaps = np.zeros(11, np.int64)
    gaps[[5, 7, 2]] = 3, 1, 2
    for size in range(1, 11):
        def squares(gap):
            after = gaps.copy()
            after[gap] -= gap < 10
            after[gap - size] += 1
            return int((after[1:10] ** 2).sum())
        open_gaps = [g for g in range(size, 10) if gaps[g]]
        assert squares(sequence_packing._least_squares(size, 10, gaps)) == min(squares(g) for g in [*open_gaps, 10])


def test_an_empty_table_packs_to_nothing(spark, files):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, *files), ["doc_id", "piece"]).count() == 0


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_words_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LEVELS", 9)  # so that words on both sides of the limit meet
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 13))) for _ in range(250)} | {"aaaaaaaaaa", "aaaaaaaaa", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: rng.choice([1, 2, 3, 11, 60]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), (None,)]
    got = {r["word"]: r for r in spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string"), 3, 2, 5).collect()}
    kept = {w: n for w, n in counts.items() if n >= 2}
    assert set(got) == set(kept)
    forms = {}
    for w, n in kept.items():
        near = [v for v in kept if v != w and one_edit(v, w)]
        best = min(near, key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best and kept[best] >= 5 * n else None
        assert (got[w]["n"], got[w]["n_near"], got[w]["form"], got[w]["form_n"]) == (n, len(near), forms[w], kept.get(forms[w])), w
    for w in kept:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w]["root"] == root


def test_forms_lead_to_the_last_one(spark):
    steps = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(7)], "word string, root string")
    assert {r["root"] for r in spelling_variants.follow_forms(steps).collect()} == {"w7"}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Große STRAßE, naïve-Ärger x1abcdef", "a"), (2, None, "b"), (3, "", None)], "doc_id int, text string, word string")
    assert sorted(r["word"] for r in spelling_variants.text_words(docs, min_letters=5).collect()) == ["abcdef", "große", "naïve", "straße", "Ärger"]
    assert spelling_variants.spelling_variants(docs.select("word").where("false")).count() == 0


def test_vector_codes_match_a_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).round(1).tolist()  # rounded, so distances tie
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows = [(i, v, "x") for i, v in enumerate([*odd, *vectors, vectors[0]])]
    table = spark.createDataFrame(rows, "vec_id int, vec array<float>, code string")
    whole = vector_codes.whole_vectors(table, "vec", 16)
    books = vector_codes.fit_codebooks(whole, "vec_id", "vec", parts=2, entries=20, rounds=3)
    got = vector_codes.encode_vectors(whole, "vec", books)
    assert got.columns == ["vec_id", "code", "error"]

    points = np.floor(np.array([*vectors, vectors[0]], np.float32).astype(float) * 16).astype(np.int64)
    halves, want = [points[:, :4], points[:, 4:]], [points[:20, :4].copy(), points[:20, 4:].copy()]
    distances = lambda p, book: ((p[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(3):
        for p, book in zip(halves, want):
            nearest = distances(p, book).argmin(axis=1)
            for e in set(nearest):
                book[e] = p[nearest == e].sum(axis=0) // (nearest == e).sum()
    assert (books == np.stack(want)).all()
    found = [distances(p, book) for p, book in zip(halves, want)]
    rows = {r["vec_id"]: (r["code"], r["error"]) for r in got.collect()}
    assert rows == {i + 5: (f"{found[0][i].argmin():02x}{found[1][i].argmin():02x}", found[0][i].min() + found[1][i].min()) for i in range(301)}
    first = vector_codes.decode_vectors(got.where("vec_id = 5"), books, 16).first()
    assert first["decoded"] == [x / 16 for part, book in enumerate(want) for x in book[int(first["code"][2 * part: 2 * part + 2], 16)].tolist()]


def test_vectors_that_cannot_be_compressed(spark):
    empty = spark.createDataFrame([], "vec_id int, vec array<bigint>")
    books = vector_codes.fit_codebooks(empty, "vec_id", "vec")
    assert vector_codes.encode_vectors(empty, "vec", books).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit_codebooks(spark.createDataFrame([(1, [1, 2, 3])], empty.schema), "vec_id", "vec")

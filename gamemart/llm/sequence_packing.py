"""Packs tokenised texts into training sequences of a fixed length, by the sum-of-squares rule.

Texts become runs of token ids that end with an end token. Longer runs are cut into pieces of the full
length, with any shorter piece first. Pieces are dealt by hash into groups of about `GROUP` and each group
is packed in one task, so the work spreads over the cluster and a task's memory doesn't grow with the corpus.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamemart.llm.tables import free_name, read_corpus_table, stage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{50000}")
GROUP = 50_000
NEVER = np.iinfo(np.int64).max


class TextEncoder:
    """Token ids of whole texts; strings of special tokens are ordinary text.

    Both files hold the same vocabulary. The rank file's encoder is several times faster; the other one
    takes over where a text has white space too long for it.
    """

    def __init__(self, ranks: bytes, tokenizer: bytes):
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.sturdy = Tokenizer.from_buffer(tokenizer)
        self.sturdy.encode_special_tokens = True

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= 50_000 and LONG_SPACE.search(text):
            return np.array(self.sturdy.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


ENCODERS: dict[int, TextEncoder] = {}  # one per worker process and pair of files


def token_pieces(docs: DataFrame, ranks_file: str, tokenizer_file: str, capacity: int = 2048, end_token: int = 0, text: str = "text") -> DataFrame:
    """One row per piece of each document: its other columns, `piece` (from 0), `start` (the document's
    ids before it), `length`, and `ids` (little-endian unsigned 32-bit integers).

    A document's ids end with `end_token`, so a NULL or empty text is one piece of one id. Only the first
    piece may be shorter than `capacity` where there are several. New columns replace ones of the same name;
    repeated rows give repeated pieces.
    """
    spark = docs.sparkSession
    load = lambda path: bytes(spark.read.format("binaryFile").load(path).first()["content"]) if "://" in path else open(path, "rb").read()
    files = spark.sparkContext.broadcast((load(ranks_file), load(tokenizer_file)))
    new = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
    kept = [c for c in docs.columns if c.lower() not in {*new, text.lower()}]
    whole = free_name(docs, "_text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(files.value)
        encoder = ENCODERS.get(key) or ENCODERS.setdefault(key, TextEncoder(*files.value))
        for large in batches:
            for batch in (large.slice(i, 512) for i in range(0, large.num_rows, 512)):
                row, piece, start, length, ids = [], [], [], [], []
                for i, value in enumerate(batch.column(batch.num_columns - 1)):
                    own = np.append(encoder.ids(value.as_py() or ""), np.uint32(end_token)).astype("<u4")
                    ends = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                    for k, end in enumerate(ends):
                        begin = ends[k - 1] if k else 0
                        row.append(i), piece.append(k), start.append(begin), length.append(end - begin), ids.append(own[begin:end].tobytes())
                others = [batch.column(i).take(pa.array(row, pa.int64())) for i in range(len(kept))]
                made = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([*others, *made], [*kept, *new])

    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {t}" for c, t in new.items())])
    return docs.select(*kept, F.col(text).alias(whole)).mapInArrow(cut, fields)


def _least_squares(size: int, capacity: int, gaps: np.ndarray) -> int:
    """The gap that takes the piece so that the squared numbers of open sequences per gap grow least."""
    change = np.where(gaps[size:capacity] > 0, 2 * (gaps[: capacity - size] - gaps[size:capacity] + 1), NEVER)
    if size == capacity:
        return capacity
    change[0] -= gaps[size] > 0  # a full sequence isn't open: its gap of 0 isn't counted
    best = int(change.argmin())
    return size + best if change[best] <= 2 * gaps[capacity - size] + 1 else capacity


def _tightest(size: int, capacity: int, gaps: np.ndarray) -> int:
    """The smallest gap that takes the piece."""
    room = np.flatnonzero(gaps[size:capacity])
    return size + int(room[0]) if len(room) else capacity


def _place(lengths: np.ndarray, order: np.ndarray, capacity: int, choose: Callable[[int, int, np.ndarray], int]) -> np.ndarray:
    """Put pieces into sequences one by one; the sequence of each, numbered from 0."""
    gaps, by_gap = np.zeros(capacity + 1, np.int64), [[] for _ in range(capacity + 1)]
    found, made = np.empty(len(lengths), np.int64), 0
    for i in order.tolist():
        size = int(lengths[i])
        gap = choose(size, capacity, gaps)
        if gap == capacity:
            sequence, made = made, made + 1
        else:
            sequence = by_gap[gap].pop()
            gaps[gap] -= 1
        if gap > size:
            gaps[gap - size] += 1
            by_gap[gap - size].append(sequence)
        found[i] = sequence
    return found


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, numbered from 0 without gaps.

    Pieces over half of the capacity come first and the smallest tenth last, each in the given order;
    every one goes where the sum of squares grows least. What is then left in sequences that aren't full is
    placed once more, largest first into the tightest gap, if that takes fewer sequences.
    """
    smallest = np.argsort(lengths, kind="stable")[: len(lengths) // 10]
    turn = np.where(lengths > capacity // 2, 0, 1)
    turn[smallest] = 2
    order = np.lexsort((np.where(turn == 2, -lengths, 0), turn))
    found = _place(lengths, order, capacity, _least_squares)
    filled = np.bincount(found, weights=lengths)
    rest = np.flatnonzero(filled[found] < capacity)
    again = _place(lengths[rest], np.argsort(-lengths[rest], kind="stable"), capacity, _tightest)
    if len(rest) and again.max() + 1 < len(np.unique(found[rest])):
        found[rest] = again + len(filled)
    return np.unique(found, return_inverse=True)[1]


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int = 2048) -> DataFrame:
    """`pieces` (of at most `capacity` tokens, in a column `length`) with `sequence_id` and `offset`, their
    place in it.

    Sequences have no gaps: offsets start at 0 and each follows the end of the piece before. `key` names
    columns that tell the pieces apart. Rows that agree in them may trade places. New columns replace ones of
    the same name. The pieces are read twice, so pass a stored table.
    """
    new = {"sequence_id": "bigint", "offset": "bigint"}
    pieces = pieces.drop(*[c for c in pieces.columns if c.lower() in new])
    group, turn = free_name(pieces, "_group"), free_name(pieces, "_turn")
    groups = max(1, round(pieces.count() / GROUP))
    dealt = pieces.withColumn(turn, F.xxhash64(*key)).withColumn(group, F.pmod(F.xxhash64(turn), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(turn, "ascending"), ("length", "ascending")]).combine_chunks()
        lengths = table["length"].to_numpy().astype(np.int64)
        found = pack_lengths(lengths, capacity)
        order = np.argsort(found, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, found[order][1:] != found[order][:-1]]
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        own = table[group][0].as_py() << 32
        return table.drop_columns([turn, group]).append_column("sequence_id", pa.array(found + own, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), *(f"{c} {t}" for c, t in new.items())])
    return dealt.groupBy(group).applyInArrow(pack, fields)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """`sequence_id`, `ids` and `n_pieces` of every sequence: the ids of its pieces in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts"), F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"), F.size("parts").alias("n_pieces"))


def run_sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes when all are packed into sequences of 2,048 tokens.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")]
    pieces = token_pieces(read_corpus_table(spark, folder, "documents").select("doc_id", "text"), *files)
    sizes = stage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack_pieces(sizes, ["doc_id", "piece"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

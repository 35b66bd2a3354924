"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the sum of their components; a part
starts at its own sum and moves outward. As the squared difference of two sums never exceeds the dimension
times the squared distance, the search ends once that difference rules out anything nearer.
All arithmetic is on integers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.tables import free_name, read_corpus_table, stage


class NearestEntry:
    """Nearest entries of one codebook (a row per entry) by squared Euclidean distance."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.entries, self.sums = entries[self.order], sums[self.order]

    def search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part, the place of its nearest entry (ties: the lower one) and the squared distance."""
        best = np.full(len(parts), -1, np.int64)
        found = np.zeros(len(parts), np.int64)
        rows, sums, last = np.arange(len(parts)), parts.sum(axis=1), len(self.sums)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        while len(rows):
            none_left, none_right = left < 0, right == last
            below = sums - self.sums[np.maximum(left, 0)]
            above = self.sums[np.minimum(right, last - 1)] - sums
            go_left = ~none_left & (none_right | (below <= above))
            gap = np.where(go_left, below, above)
            far = (best[rows] >= 0) & (gap * gap > best[rows] * parts.shape[1])
            if (stop := far | none_left & none_right).any():
                rows, sums, left, right, go_left = (x[~stop] for x in (rows, sums, left, right, go_left))
            entry = np.where(go_left, left, right)
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            place, before = self.order[entry], best[rows]
            better = (before < 0) | (distance < before) | (distance == before) & (place < found[rows])
            best[rows[better]], found[rows[better]] = distance[better], place[better]
            left, right = left - go_left, right + ~go_left
        return found, best


def whole_vectors(table: DataFrame, vector: str, scale: int = 1024) -> DataFrame:
    """`table` with each component x of `vector` as the integer floor(scale * x).

    Rows go whose vector is NULL, empty, or holds NULL, NaN or an infinite number.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)
    return table.where(usable).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != size).any():
        raise ValueError(f"vectors differ in length: {size} and {int(lengths[lengths != size][0])} components")
    found = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    if len(found) and np.abs(found).max() * size >= 1 << 30:
        raise OverflowError("components are too large for exact distances; use a smaller scale")
    return found


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) fitted to all `vectors`, which hold integers.

    They start as the vectors with the smallest keys. In each round every part goes to its nearest
    entry, and each entry that got any becomes the mean of its parts, rounded down. Every task adds up its own
    parts, so one row per entry and task is shuffled, and one per entry reaches the driver.
    """
    first = np.array([r[0] for r in vectors.orderBy(key, vector).select(vector).limit(entries).collect()], np.int64)
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    size = first.shape[1]
    if size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    width = size // parts
    books = first.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    columns = [f"s{i}" for i in range(width)]

    for _ in range(rounds):
        def gather(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            searches = [NearestEntry(book) for book in books]
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                rows = _matrix(batch.column(0), size)
                for p, search in enumerate(searches):
                    own = rows[:, p * width : (p + 1) * width]
                    found, _ = search.search(own)
                    counts[p] += np.bincount(found, minlength=len(first))
                    np.add.at(sums[p], found, own)
            p, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (p, entry, counts[p, entry], *sums[p, entry].T)], ["part", "entry", "n", *columns])

        got = vectors.select(vector).mapInArrow(gather, ", ".join(f"{c} bigint" for c in ["part", "entry", "n", *columns]))
        books = books.copy()
        for part, entry, n, *total in got.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(c) for c in columns]).collect():
            books[part, entry] = np.array(total, np.int64) // n
    return books


def encode_vectors(vectors: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """`vectors` with `code` (two hex digits for each part's nearest entry) in place of the vector, and
    `error`, the squared distance to the vector that the code stands for.

    New columns replace ones of the same name.
    """
    new = {"code": "string", "error": "bigint"}
    kept = [c for c in vectors.columns if c.lower() not in {*new, vector.lower()}]
    last = free_name(vectors, "_vector")
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntry(book) for book in books]
        for batch in batches:
            rows = _matrix(batch.column(batch.num_columns - 1), parts * width)
            found = [search.search(rows[:, p * width : (p + 1) * width]) for p, search in enumerate(searches)]
            codes = np.stack([place for place, _ in found], axis=1).astype(np.uint8)
            made = [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(distance for _, distance in found), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*kept, *new])

    fields = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {t}" for c, t in new.items())])
    return vectors.select(*kept, F.col(vector).alias(last)).mapInArrow(encode, fields)


def decode_vectors(coded: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """`coded` with `decoded`: the vector of doubles that each code stands for."""
    parts = [F.element_at(F.lit([[x / scale for x in entry] for entry in book.tolist()]), F.conv(F.substring("code", 2 * p + 1, 2), 16, 10).cast("int") + 1) for p, book in enumerate(books)]
    return coded.withColumn("decoded", F.concat(*parts))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding, with the error of all that share its label."""
    table = read_corpus_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    vectors = stage(whole_vectors(table, "embedding"), "vectors")
    books = fit_codebooks(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stage(encode_vectors(vectors, "embedding", books), "codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

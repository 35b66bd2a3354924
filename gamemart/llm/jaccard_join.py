"""Link documents whose sets of word shingles are similar, by a prefix-filtered Jaccard join.

1. Texts with equal shingle sets form one class; only classes are compared.
2. Shingles are ordered rare first, by counts over all texts. Two sets with Jaccard similarity t
   share a shingle among the first |x| - ceil(t |x|) + 1 of each, so only those prefixes are joined.
3. Length, positional and suffix filters drop pairs that can't reach t. The suffix filter compares
   how many shingles each set has in ranges of the hash: the smaller counts bound the overlap.
   Pairs of the second pass also compare 512 parities, which bound how much two sets differ.
4. Each remaining pair is verified once, on whole sets.

Large groups of near copies share many prefix shingles. Pairs are therefore compared in two passes.
First each class that holds a shingle is compared with up to 16 pivots, classes that hold it too. Then
only pairs that the links found so far don't connect are compared, which leaves no link between
different components out and doesn't list all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.llm.components import connected_components
from gamemart.llm.shingles import U64, mix, shingle_set
from gamemart.llm.tables import read_corpus_table, stage

PER_RANGE = 4  # mean shingles in a hash range of the suffix filter
COUNTERS = 1 << 20  # shared counters for shingle frequencies; they only steer the order
CHUNK = 1 << 14
ROWS_PER_SALT = 2000
PIVOTS = 16
PARITY_WORDS = 8  # 64 parities each
FIELDS = ["doc_id", "n", "class", "ranges", "parities", "chunk"]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    return (shingle_set(t or b"", size) for t in batch.column("text").to_pylist())


def _class(items: np.ndarray) -> int | None:
    """A 64-bit label that equal sets share; None for an empty set."""
    return int(mix(mix(items + U64(7)).sum(dtype=U64, keepdims=True)).view(np.int64)[0]) if len(items) else None


def _range_counts(items: np.ndarray) -> np.ndarray:
    """How many shingles lie in each of 2**k equal hash ranges; k grows with the set."""
    bits = max(4, (len(items) // PER_RANGE).bit_length())
    return np.bincount((items >> U64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u2")


def _parities(items: np.ndarray) -> np.ndarray:
    """For each of 512 hash classes, whether the set has an odd number of shingles in it, as bits.

    Each shingle that only one of two sets has changes one parity, so the sets differ in at least
    as many shingles as their parities do.
    """
    odd = np.bincount(((items >> U64(20)) % U64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's size, class, range counts and parities; per task also the shingle counters in chunks."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            n, labels, ranges, parities = [], [], [], []
            for items in _sets(batch, size):
                np.add.at(counters, (items & U64(COUNTERS - 1)).astype(np.int64), 1)
                n.append(len(items))
                labels.append(_class(items))
                ranges.append(_range_counts(items).tobytes())
                parities.append(_parities(items))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(labels, pa.int64()), pa.array(ranges, pa.binary()),
                 pa.array(parities, pa.list_(pa.int64())), pa.nulls(len(n), pa.int64())], FIELDS)
        chunks = [i for i in range(0, COUNTERS, CHUNK) if counters[i:i + CHUNK].any()]
        none = pa.nulls(len(chunks), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array([counters[i:i + CHUNK].tobytes() for i in chunks], pa.binary()),
             pa.nulls(len(chunks), pa.list_(pa.int64())), pa.array(chunks, pa.int64())], FIELDS)

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, n bigint, class bigint, ranges binary, parities array<bigint>, chunk bigint")


def _frequencies(signatures: DataFrame) -> np.ndarray:
    """The shingle counters summed over all tasks: a fixed 2**20 numbers."""
    def add(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CHUNK, dtype=np.int64)
        for frame in frames:
            for part in frame["ranges"]:
                total += np.frombuffer(part, dtype=np.int64)
        yield pd.DataFrame({"chunk": [key[0]], "counts": [total.tobytes()]})

    total = np.zeros(COUNTERS, dtype=np.int64)
    for r in signatures.where("chunk is not null").select("chunk", "ranges").groupBy("chunk").applyInPandas(add, "chunk bigint, counts binary").collect():
        total[r["chunk"]:r["chunk"] + CHUNK] = np.frombuffer(r["counts"], dtype=np.int64)
    return total


def _prefixes(docs: DataFrame, frequencies: np.ndarray, size: int, percent: int, rows_per_salt: int) -> DataFrame:
    """(shingle, class, n, place, salt, salted): the rare-first prefix of each set, once per class and batch.

    Shingles that stand out as very frequent get several salts, so that their rows spread over tasks;
    `salted` marks all rows of such a shingle.
    """
    shared, usual = docs.sparkSession.sparkContext.broadcast(frequencies), 2 * int(frequencies.mean())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, parts = {None}, []
            for items in _sets(batch, size):
                label = _class(items)
                if label in seen:
                    continue
                seen.add(label)
                length = len(items) - (percent * len(items) + 99) // 100 + 1
                common = shared.value[(items & U64(COUNTERS - 1)).astype(np.int64)]
                first = np.lexsort((items, common))[:length]
                salts = 1 + np.maximum(0, common[first] - usual) // rows_per_salt
                parts.append((items[first].view(np.int64), np.full(length, label), np.full(length, len(items)), np.arange(length), label % salts, salts > 1))
                if len(parts) == 1000:
                    yield _posting_batch(parts)
                    parts = []
            if parts:
                yield _posting_batch(parts)

    return docs.select("text").mapInArrow(scan, "shingle bigint, class bigint, n int, place int, salt int, salted boolean")


def _posting_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*parts)]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i8", "i4", "i4", "i4", "?"))], ["shingle", "class", "n", "place", "salt", "salted"])


def _shared(postings: DataFrame) -> DataFrame:
    """The rows of shingles that several classes hold, with some of those classes' rows as `pivots`.

    Most shingles occur once; a window drops them after the only shuffle of all postings. All
    rows of salted shingles stay until the second step, which joins map-side combined minimums over
    all salts: a class alone in its salt may share the shingle with classes in others.
    """
    group = Window.partitionBy("shingle", "salt")
    several = postings.select("*", F.min("class").over(group).alias("low"), F.max("class").over(group).alias("high"))
    rows = stage(several.where("low != high or salted").select("shingle", "class", "n", "place").distinct(), "jaccard_postings")
    ends = rows.groupBy("shingle", F.pmod(F.xxhash64("class"), F.lit(PIVOTS)).alias("part")).agg(
        F.min(F.struct("class", "n", "place")).alias("pivot"), F.min("class").alias("low"), F.max("class").alias("high"))
    pivots = ends.groupBy("shingle").agg(F.collect_list("pivot").alias("pivots"), F.min("low").alias("low"), F.max("high").alias("high"))
    return rows.join(pivots.where("low != high").select("shingle", "pivots"), "shingle")


def _possible(a: Column, b: Column, percent: int) -> Column:
    """Length and positional filters for two rows of one shingle: can the sets still reach the similarity?

    Before their first shared shingle, number i of one set and j of the other, the sets share nothing,
    and from it on at most min(|x| - i, |y| - j). Later shared shingles pass only if the first one does.
    """
    n1, n2, i, j = a["n"], b["n"], a["place"], b["place"]
    most = F.least(n1 - i, n2 - j)
    return (100 * F.least(n1, n2) >= percent * F.greatest(n1, n2)) & ((100 + percent) * most >= percent * (n1 + n2))


def _close(a: Column, b: Column, percent: int) -> Column:
    """Do the parities of two sets differ in no more places than sets of this similarity can?"""
    differing = sum((F.bit_count(a["parities"][i].bitwiseXOR(b["parities"][i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (a["n"] + b["n"])


def _suffix_filter(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose counts per hash range already differ too much."""
    @F.pandas_udf("boolean")
    def close(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for pair in zip(x, y):
            few, many = sorted((np.frombuffer(c, dtype="<u2").astype(np.int64) for c in pair), key=len)
            most = np.minimum(few, many.reshape(len(few), -1).sum(axis=1)).sum()
            out.append((100 + percent) * most >= percent * (few.sum() + many.sum()))
        return pd.Series(out, dtype=bool)

    side = lambda c: classes.select(F.col("class").alias(c), F.col("ranges").alias(f"ranges_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(close("ranges_a", "ranges_b")).select("a", "b")


def _verify(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets reach the similarity."""
    pairs = stage(_suffix_filter(pairs.distinct(), classes, percent), "jaccard_pairs")
    wanted = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
    members = classes.join(wanted, "class", "left_semi").select("class", "doc_id")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # an id may be repeated with other texts: keep the text that has the class
            found = [(label, items.tobytes()) for label, items in zip(batch.column("class").to_pylist(), _sets(batch, size)) if _class(items) == label]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())], ["class", "items"])

    sets = stage(docs.join(members, "doc_id").select("class", "text").mapInArrow(make, "class bigint, items binary").dropDuplicates(["class"]), "jaccard_sets")

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for one, two in zip(x, y):
            one, two = np.frombuffer(one, dtype=U64), np.frombuffer(two, dtype=U64)
            both = len(one) + len(two) - len(np.union1d(one, two))
            out.append(100 * both >= percent * (len(one) + len(two) - both))
        return pd.Series(out, dtype=bool)

    side = lambda c: sets.select(F.col("class").alias(c), F.col("items").alias(f"items_{c}"))
    return stage(pairs.join(side("a"), "a").join(side("b"), "b").where(similar("items_a", "items_b")).select("a", "b"), "jaccard_links")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75,
                   rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when 100 * |A n B| >= percent * |A u B| for their sets of distinct shingles
    of `size` words. `component_id` is the smallest document id that links reach. A text with fewer
    words is one shingle; a NULL or blank text has none and stays alone. Repeated rows give
    repeated results. The rows of a very frequent shingle are spread over tasks, about `rows_per_salt`
    to each; the result doesn't depend on it.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    signatures = stage(_signatures(docs, size), "jaccard_signatures")
    members = signatures.where("chunk is null").select("doc_id", "n", "class", "ranges", "parities")
    classes = stage(members.where("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("ranges").alias("ranges"), F.first("parities").alias("parities")), "jaccard_classes")
    rows = stage(_shared(_prefixes(docs, _frequencies(signatures), size, percent, rows_per_salt)), "jaccard_shared")

    # pass 1: every class against the pivots of each of its shingles
    row = F.struct("class", "n", "place")
    tries = F.filter("pivots", lambda pivot: (pivot["class"] != F.col("class")) & _possible(row, pivot, percent))
    stars = rows.select("class", F.explode(tries["class"]).alias("pivot"))
    near = stars.select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b"))
    links = _verify(near, classes, docs, size, percent)
    groups = connected_components(links)

    # pass 2: pairs of classes that share a shingle but aren't connected yet
    known = classes.join(groups, classes["class"] == groups["node"], "left").select("class", "parities", F.coalesce("component", "class").alias("component"))
    grouped = rows.join(known, "class").select(
        "shingle", "class", "n", "place", "parities", "component", F.array_contains(F.col("pivots.class"), F.col("class")).alias("is_pivot"))
    counts = grouped.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
    main = counts.groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
    open_rows = stage(grouped.join(main.where("groups > 1"), "shingle"), "jaccard_open")
    compared = F.struct("class", "n", "place", "parities")
    strays = open_rows.where("component != main and not is_pivot").select("shingle", "component", compared.alias("x"))
    others = open_rows.where("not is_pivot").select("shingle", F.col("component").alias("other"), (F.col("component") == F.col("main")).alias("in_main"), compared.alias("y"))
    apart = strays.join(others, "shingle").where(
        (F.col("component") != F.col("other")) & (F.col("in_main") | (F.col("x.class") < F.col("y.class")))
        & _possible(F.col("x"), F.col("y"), percent) & _close(F.col("x"), F.col("y"), percent))
    more = _verify(apart.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")), classes, docs, size, percent)

    # the groups of pass 1 are already stars, so few steps are left
    final = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = classes.join(final, classes["class"] == final["node"], "left").select("class", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("class", "component_id")
    return members.join(labels, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles reach a Jaccard similarity of 0.75."""
    return similar_groups(read_corpus_table(spark, folder, "documents"))

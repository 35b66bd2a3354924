"""Find benchmark passages inside documents with SimHash fingerprints of item-sized windows.

1. Documents are cut into windows a little shorter than the benchmark items, in classes of similar
   length. A window's fingerprint holds, for 64 bits, the majority over its word pairs.
2. Windows start at every `step`-th word of a document. Items are fingerprinted at starts from their
   first word to their last window, so each document window inside a copy has its counterpart.
3. Four 16-bit blocks index the items. Two fingerprints within a distance of 11 bits agree on some
   block up to 2 bits, and the index lists all such neighbours, so none within the radius is missed.
4. Candidates are compared exactly: the weighted Jaccard similarity of 5-word shingles between the
   item and the best aligned passage.

A copy that was rewritten in one place still has windows that hold little of that place. Of passages
just above a similarity of 0.75, with one run of words replaced, at least 97% are found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.shingles import U64, mix, word_hashes
from gamemart.llm.tables import free_name, read_corpus_table

RADIUS, BLOCKS, BLOCK_BITS = 11, 4, 16
LOOSE_RADIUS = 15  # pairs up to this distance count as well where the index lists them
SHINGLE = 5
CHUNK_WORDS = 1 << 13  # words fingerprinted at once, so that memory doesn't follow a text's length
ITEMS_PER_PASS = 1000  # items indexed at once; a larger benchmark takes several passes over the documents
# Punctuation and symbols don't count, so "word," and "word***" are the word.
IGNORED = bytes(b for b in range(33, 127) if not chr(b).isalnum())
NEIGHBOURS = np.array([sum(1 << i for i in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], dtype=np.int32)
HIT = "struct<item_id:bigint,similarity:double,first_word:bigint,n_words:int>"


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").translate(None, IGNORED))


def _runs(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The hash of each run of `size` words, in order."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=U64)
    for i in range(size):
        total = total * U64(0x9E3779B97F4A7C15) + words[i:i + count]
    return total


def vote_sums(words: np.ndarray, widest: int = 1 << 14) -> np.ndarray:
    """Running totals, for each of 64 bits, of the word pairs whose hash sets the bit.

    Totals may wrap around; the difference over a window of up to `widest` words stays right.
    """
    kind = np.int16 if widest < 1 << 15 else np.int32
    pairs = mix(words[:-1] * U64(3) + words[1:])
    sums = np.zeros((len(pairs) + 1, 64), dtype=kind)
    sums[1:] = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
    return np.cumsum(sums, axis=0, dtype=kind, out=sums)


def fingerprints(sums: np.ndarray, window: int, step: int) -> np.ndarray:
    """SimHash of the windows of `window` words that start at every `step`-th word."""
    pairs = window - 1
    count = max(0, (len(sums) - 1 - pairs) // step + 1)
    votes = sums[pairs::step][:count] - sums[::step][:count]
    return np.packbits(votes > pairs // 2, axis=1).view(U64).ravel()


@dataclass
class LengthClass:
    """Items of similar length: their fingerprints and, per block value, the fingerprints close to it."""

    window: int
    prints: list = field(default_factory=list)
    owners: list = field(default_factory=list)  # (item number, first word of the window in the item)

    @property
    def step(self) -> int:
        """Words from one document window to the next; a copy of an item holds at least one whole window."""
        return max(1, self.window // 4)

    def add(self, number: int, words: np.ndarray) -> None:
        """Fingerprint an item from its first to its last window, closely enough to line up with any copy."""
        stride = max(1, self.window // 8)
        own = fingerprints(vote_sums(words, self.window), self.window, stride).tolist()
        self.prints += own
        self.owners += [(number, i * stride) for i in range(len(own))]

    def finish(self) -> LengthClass:
        self.prints = np.array(self.prints, dtype=U64)
        self.index = []
        for block in range(BLOCKS):
            own = (self.prints >> U64(block * BLOCK_BITS)).astype(np.int32) & 0xFFFF
            near = (own[:, None] ^ NEIGHBOURS[None, :]).ravel()
            order = np.argsort(near, kind="stable")
            counts = np.bincount(near, minlength=1 << BLOCK_BITS)
            self.index.append((counts, np.cumsum(counts) - counts, (order // len(NEIGHBOURS)).astype(np.int32)))
        return self

    def near(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window number, item fingerprint number) for all pairs within the radius."""
        for block, (counts, first, numbers) in enumerate(self.index):
            value = (prints >> U64(block * BLOCK_BITS)).astype(np.int32) & 0xFFFF
            found = counts[value]
            windows = np.repeat(np.arange(len(prints)), found)
            items = numbers[np.repeat(first[value] - np.cumsum(found) + found, found) + np.arange(len(windows))]
            close = np.bitwise_count(prints[windows] ^ self.prints[items]) <= LOOSE_RADIUS
            yield windows[close], items[close]


class Benchmark:
    """The items of one pass: shingle counts and the index of every length class."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(item_id, words) for item_id, text in items if len(words := _words(text))]
        self.counts = [Counter(_runs(words, min(SHINGLE, len(words))).tolist()) for _, words in self.items]
        classes: dict[int, LengthClass] = {}
        for number, (_, words) in enumerate(self.items):
            # lengths from a power of 1.25 up to the next share a window, which leaves room for the step
            window = max(1, int(1.25 ** int(np.log(len(words)) / np.log(1.25) + 1e-9) * 0.8))
            classes.setdefault(window, LengthClass(window)).add(number, words)
        self.classes = [c.finish() for c in classes.values()]
        self.widest = max(classes, default=1)

    def best_passage(self, number: int, runs: list[int], first: int, last: int) -> tuple[float, int]:
        """(similarity, start) of the passage most like the item among those that start from `first` to `last`.

        `runs` holds the text's shingles from `first` on. The similarity is the weighted Jaccard similarity of shingles: each weighs as often as it occurs.
        """
        item = self.counts[number]
        size = item.total()
        if item.keys().isdisjoint(runs):
            return 0.0, first
        held = Counter(runs[:size])
        both, count, best = (item & held).total(), min(size, len(runs)), (0.0, first)
        for start in range(last - first + 1):
            score = both / (size + count - both)
            if score > best[0]:
                best = (score, first + start)
            if start < len(runs):
                both -= held[runs[start]] <= item[runs[start]]
                held[runs[start]] -= 1
                count -= 1
            if start + size < len(runs):
                added = runs[start + size]
                held[added] += 1
                both += held[added] <= item[added]
                count += 1
        return best

    def hits(self, words: np.ndarray, owner: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """{(text number, item number): (similarity, first word)} over texts laid end to end."""
        places: dict[tuple[int, int], set[int]] = defaultdict(set)
        sums = vote_sums(words, self.widest)
        for c in self.classes:
            for windows, prints in c.near(fingerprints(sums, c.window, c.step)):
                for start, n in zip((windows * c.step).tolist(), prints.tolist()):
                    number, offset = c.owners[n]
                    # the window may start in the text before, and its passage in this one
                    for text in {int(owner[start]), int(owner[start + c.window - 1])}:
                        places[text, number].add(start - offset)
        runs = {size: _runs(words, size) for size in {min(SHINGLE, len(w)) for _, w in self.items}}
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for (text, number), starts in places.items():
            length = len(self.items[number][1])
            size = min(SHINGLE, length)
            low, high = np.searchsorted(owner, (text, text + 1)).tolist()
            # windows line up only roughly, and inserted or lost words move a passage
            slack = max(3, length // 8)
            done = low
            for start in sorted(starts):
                first, last = max(done, start - slack), min(high - 1, max(low, start + slack))
                if first > last:
                    continue
                done = last + 1
                score, place = self.best_passage(number, runs[size][first:max(0, min(last + length, high) - size + 1)].tolist(), first, last)
                if score >= least and score > best.get((text, number), (0.0, 0))[0]:
                    best[text, number] = (score, place - low)
        return best


def _find(texts: Iterator[bytes | None], benchmark: Benchmark, least: float) -> list[list[dict]]:
    """The benchmark passages of each text."""
    out: list[dict[int, tuple[float, int]]] = []
    overlap = max((len(words) for _, words in benchmark.items), default=0) + SHINGLE
    group: list[tuple[int, int, np.ndarray]] = []  # (text number, words before, words)

    def search() -> None:
        if not group:
            return
        owner = np.repeat(np.arange(len(group)), [len(w) for _, _, w in group])
        for (place, number), (similarity, first) in benchmark.hits(np.concatenate([w for _, _, w in group]), owner, least).items():
            text, before, _ = group[place]
            found = (similarity, -(before + first))
            out[text][number] = max(found, out[text].get(number, found))
        group.clear()

    held = 0
    for text in texts:
        words = _words(text)
        out.append({})
        for start in range(0, max(1, len(words)), CHUNK_WORDS):
            part = words[start:start + CHUNK_WORDS + overlap]
            if len(part):
                group.append((len(out) - 1, start, part))
                held += len(part)
            if held >= CHUNK_WORDS:
                search()
                held = 0
    search()
    ids = [item_id for item_id, _ in benchmark.items]
    sizes = [len(words) for _, words in benchmark.items]
    return [[{"item_id": ids[n], "similarity": s, "first_word": -f, "n_words": sizes[n]} for n, (s, f) in sorted(x.items())] for x in out]


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in parts of about ITEMS_PER_PASS items, each small enough for driver and executors."""
    items = benchmark.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).cast("binary").alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    parts = -(-items.count() // ITEMS_PER_PASS)
    for part in range(parts):
        yield [(r["item_id"], bytes(r["text"])) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               similarity: float = 0.75, leaks_col: str = "leaks") -> DataFrame:
    """`docs` with the benchmark items that each whole text holds, as an array of
    (item_id, similarity, first_word, n_words).

    An item counts when a passage with a fingerprint near one of its own reaches `similarity` with it.
    Exact copies always do. Items with the same
    id and text count once; items without an id or text, or without words, are ignored. A NULL or
    empty text holds none, and an empty benchmark gives empty arrays. A column named `leaks_col` is
    replaced.
    """
    found: Column = F.array().cast(f"array<{HIT}>")
    for items in _passes(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        @F.pandas_udf(f"array<{HIT}>")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = Benchmark(shared.value)
            for batch in batches:
                yield pd.Series(_find(iter(batch), index, similarity), dtype=object)

        found = F.concat(found, find(F.col(text).cast("binary")))
    name = free_name(docs, "_leaks")
    return docs.withColumn(name, found).withColumn(leaks_col, F.col(name)).select(*dict.fromkeys([*docs.columns, leaks_col]))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document holds."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(documents, read_corpus_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))

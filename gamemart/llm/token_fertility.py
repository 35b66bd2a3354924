"""Quality rules from how a public tokeniser cuts a text, next to simple word and line counts.

Natural text of a language takes few tokens per word, hardly ever falls back to bytes, and spreads
over many tokens. Characters per token count letters and digits alone, as symbols between words take
tokens without saying more. Each measure has a band per language, placed around the quartiles of all of
the language's documents; a document outside a band is rejected. Short texts vary more, so the band for
characters per token is wider for them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.shingles import U64, mix, word_hashes
from gamemart.llm.tables import read_corpus_table, stage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# A band reaches this many times the distance between the quartiles beyond them, and at least the slack.
REACH = 3.0
SLACK = {"chars_per_token": "1 / sqrt(greatest(n_words, 1))", "byte_share": "0.02", "token_entropy": "0.1"}
FREQUENT = 1000  # languages with at least one in so many rows reach every task; there are at most so many of them
MOST_WORDS = 500_000  # distinct words whose tokens a task remembers; bounds memory, not results
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\v\f"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


class WordTokens:
    """Tokens of distinct words, remembered over the texts of a task."""

    def __init__(self, model: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.vocab_size())])
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.tokens, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def learn(self, texts: list[list[bytes]]) -> None:
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.known]
        if len(self.known) + len(new) > MOST_WORDS:
            self.clear()
            new = list(dict.fromkeys(w for words in texts for w in words))
        if new:
            ids = self.processor.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids])])
            self.tokens = np.concatenate([self.tokens, np.fromiter((t for x in ids for t in x), np.int32)])

    def measure(self, words: list[bytes], letters: int) -> tuple[float, float, float]:
        """Letters and digits per token, share of byte tokens, and token entropy relative to its maximum."""
        number, times = np.unique(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), return_counts=True)
        sizes = self.starts[number + 1] - self.starts[number]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens, weights = self.tokens[np.repeat(self.starts[number], sizes) + place], np.repeat(times, sizes)
        total = weights.sum()
        if not total:
            return 0.0, 0.0, 0.0
        shares = np.bincount(tokens, weights)
        shares = shares[shares > 0] / total
        most = np.log(min(total, len(self.is_byte)))
        return letters / total, float(weights[self.is_byte[tokens]].sum() / total), float(-(shares * np.log(shares)).sum() / most) if total > 1 else 1.0


def count_repeats(data: bytes) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    words = word_hashes(data, fold=False)
    if len(words) < 4:
        return 0
    windows = mix(words[:-2] * U64(3) + words[1:-1] * U64(5) + words[2:] * U64(7))
    _, number, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated, inside = times[number] > 1, np.zeros(len(words), dtype=bool)
    for i in range(3):
        inside[i:len(words) - 2 + i] |= repeated
    return int(inside.sum())


def _counts(data: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, lines equal to an earlier one, and repeated words."""
    inside = data.translate(None, SPACES)
    chars = len(inside) - int(np.count_nonzero((np.frombuffer(inside, np.uint8) & 0xC0) == 0x80))
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len({*lines}), count_repeats(data)


def text_fertility(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Word counts, tokeniser measures and the verdict `kept` for every row of `docs`.

    A text fails the base rules with fewer than 50 words, or with over half of its words in repeated
    3-word windows. Others are kept unless a measure is outside its language's band. Documents
    without a language form a group of their own. A NULL or empty text has no words, and fails.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kind = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordTokens(SparkFiles.get(name))
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                texts = [t or b"" for t in batch.column("text").to_pylist()]
                words = [t.split() for t in texts]
                coder.learn(words)
                rows = []
                for t, w in zip(texts, words):
                    counts = _counts(t, w)
                    signs = len(t) - len(t.translate(None, PUNCTUATION))
                    rows.append((len(w), *counts, *coder.measure(w, counts[0] - signs)))
                columns = [pa.array(c, pa.int64() if i < 5 else pa.float64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("language"), *columns], ["id", "language", *COUNTS, *MEASURES])

    fields = f"id {kind}, language string, " + ", ".join([f"{c} bigint" for c in COUNTS] + [f"{m} double" for m in MEASURES])
    narrow = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(language), F.lit("")).alias("language"), F.col(text).cast("binary").alias("text"))
    measured = stage(narrow.mapInArrow(scan, fields), "token_fertility")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)

    clean = [F.percentile_approx(F.when(~F.col("base_failed"), F.col(m)), [0.25, 0.75], 1000).alias(f"q_{m}") for m in MEASURES]
    bands = stage(measured.groupBy("language").agg(F.count(F.lit(1)).alias("rows"), *clean), "token_bands")
    total = bands.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    frequent = F.broadcast(bands.where(F.col("rows") * FREQUENT >= total))
    rare = measured.join(frequent.select("language"), "language", "left_anti").join(bands, "language")
    banded = measured.join(frequent, "language").unionByName(rare)

    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"q_{m}")[0], F.col(f"q_{m}")[1]
        reach = REACH * (high - low) + F.expr(SLACK[m])
        inside = inside & F.col(m).between(low - reach, high + reach)
    verdict = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return banded.withColumn("kept", verdict).select(F.col("id").alias(doc_id), *COUNTS, "base_failed", "kept", *MEASURES)


def run_token_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, tokeniser measures and verdict for every document.

    The tokeniser model lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    return text_fertility(read_corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

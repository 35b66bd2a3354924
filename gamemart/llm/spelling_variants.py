"""Groups words that differ by one letter, and names the common form that each rare one stands for.

The words form a trie, held as a table of its edges. States (word, position, node, edits) walk it level by
level: every pass joins them with the edges of their nodes. A state without an edit follows its own word, and
may also skip a letter or take another one; a state with an edit has to match the rest. States that reach the
end of a word name a neighbour. Each pair is found once: from its longer word or, where both are as long,
from the one whose letter comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamemart.llm.tables import stage
from gamemart.session import work_folder

END = "\0"  # stands after the last letter of every word
LEVELS = 48  # letters; longer words are compared by hashes, as each level is a pass over the cluster
PRIMES = ((2147483647, 48271), (2147483629, 69621))


def text_words(docs: DataFrame, text: str = "text", min_letters: int = 6) -> DataFrame:
    """One row per run of `min_letters` or more Latin letters in `text`, as `word`, with A-Z in lower case.

    Other columns stay; one named `word` is replaced. A NULL text has no words.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c.lower() not in (text.lower(), "word")], F.explode(runs).alias("word"))


def _write_edges(words: DataFrame) -> str:
    """Folder with the trie's edges by depth: for each node (the letters up to it) the letters that follow,
    each with those that follow it. A node has no more of them than the alphabet."""
    whole = F.concat("word", F.lit(END))
    steps = words.select(whole.alias("w"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("depth"))
    children = steps.groupBy("depth", F.expr("substring(w, 1, depth)").alias("node")).agg(F.concat_ws("", F.collect_set(F.expr("substring(w, depth + 1, 1)"))).alias("next"))
    inner = children.where("depth > 0").select(F.expr("depth - 1").alias("depth"), F.expr("substring(node, 1, depth - 1)").alias("node"), F.struct(F.expr("substring(node, depth, 1)").alias("letter"), "next").alias("edge"))
    path = work_folder(words.sparkSession, "trie")
    inner.groupBy("depth", "node").agg(F.collect_list("edge").alias("edges")).write.partitionBy("depth").parquet(path)
    return path


def _walk(words: DataFrame, longest: int) -> DataFrame:
    """Pairs (word, near) of `words` that differ by one letter, by a walk of all words through their trie."""
    spark = words.sparkSession
    edges, found = _write_edges(words), work_folder(spark, "neighbours")
    schema = "node string, edges array<struct<letter: string, next: string>>"
    states = words.select("word", F.lit("").alias("node"), F.lit(0).alias("edits"))
    for position in range(longest + 1):
        # a skipped letter leaves the node behind by one level; of equal letters in a row only the last is skipped
        here, after = (F.substring(F.concat("word", F.lit(END)), position + i, 1) for i in (1, 2))
        skipped = states.where((F.col("edits") == 0) & (here != after) & (F.length("word") > position)).select("word", "node", F.lit(1).alias("edits"))
        depths = [f"{edges}/depth={d}" for d in (position - 1, position) if 0 <= d < longest]
        level = spark.read.schema(schema).parquet(*depths) if position < longest else spark.read.schema(schema).parquet(depths[0])
        edge = lambda e: F.struct(F.concat("node", e["letter"]).alias("node"), F.when(e["letter"] == here, F.col("edits")).otherwise(1).alias("edits"))
        fits = lambda e: F.when(F.col("edits") == 1, e["letter"] == here).otherwise(e["letter"] >= here) & ((F.col("edits") == 0) & (e["letter"] == here) | e["next"].contains(after))
        moved = states.where(F.length("word") > position).join(level, "node").select("word", F.inline(F.transform(F.filter("edges", fits), edge)))
        states = stage(moved.unionByName(skipped), "states")
        # the word has ended and so has its neighbour, as the last letter was only taken with an end after it
        done = states.where((F.length("word") == position + 1) & (F.col("edits") == 1))
        done.select("word", F.col("node").alias("near")).write.mode("append").parquet(found)
    return spark.read.schema("word string, near string").parquet(found).join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near").distinct()


def gap_hashes(word: str) -> tuple[int, np.ndarray]:
    """A hash of the word, and those of the word without each of its letters in turn."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
    whole, gaps = 0, np.zeros(len(letters), np.int64)
    for prime, base in PRIMES:
        powers = [1]
        for _ in range(len(letters) - 1):
            powers.append(powers[-1] * base % prime)
        terms = letters * np.array(powers, np.int64) % prime
        ends = np.cumsum(terms)
        after = (ends[-1] - ends) % prime * pow(base, -1, prime) % prime  # letters after the gap move up by one
        whole = whole << 31 | int(ends[-1] % prime)
        gaps = gaps << 31 | (ends - terms + after) % prime
    return whole, gaps


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of long words: they agree once a letter is left out of one or of both."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for word in batch["word"]:
                whole, gaps = gap_hashes(word)
                yield pd.DataFrame({"word": word, "place": np.arange(-1, len(gaps)), "hash": np.r_[whole, gaps]})

    rows = stage(words.select("word").mapInPandas(hashes, "word string, place int, hash bigint"), "gaps")
    gaps = rows.where("place >= 0")
    other = gaps.select(F.col("word").alias("near"), "place", "hash")
    replaced = gaps.join(other, ["place", "hash"]).where((F.length("word") == F.length("near")) & (F.col("word") < F.col("near")))
    shorter = gaps.join(rows.where("place = -1").select(F.col("word").alias("near"), "hash"), "hash")
    return replaced.select("word", "near").unionByName(shorter.select("word", "near")).distinct().where(F.levenshtein("word", "near", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of the distinct `words` that differ by one inserted, deleted or replaced letter; each pair once."""
    # a word of one letter more than the limit may have neighbours on either side of it
    short, long = words.where(F.length("word") <= LEVELS), words.where(F.length("word") >= LEVELS)
    longest = short.agg(F.max(F.length("word"))).first()[0]
    pairs = [_walk(short, longest)] if longest else []
    if not long.isEmpty():
        pairs.append(_long_pairs(long))
    found = pairs[0] if pairs else words.select("word", F.col("word").alias("near")).where("false")
    return found.unionByName(pairs[1]).distinct() if len(pairs) > 1 else found


def spelling_variants(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The distinct words of `occurrences` (a row per occurrence, column `word`) and the form each stands for.

    Kept are words of at least `min_letters` letters that occur `min_count` times. `n` is a word's
    count and `n_near` the number of kept words that differ from it by one letter. `form` is the most common of
    these (ties: the smallest in code-point order) if it occurs `ratio` times as often, else NULL; `form_n` is
    its count. `root` follows forms to the last one. NULL words don't count, other columns are ignored, and
    an empty table gives an empty result.
    """
    counts = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stage(counts.where(F.col("n") >= min_count), "words")
    pairs = stage(near_words(words), "pairs")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form")))
    nearest = both.join(words.withColumnRenamed("word", "near"), "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = stage(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow_forms(steps: DataFrame) -> DataFrame:
    """(word, root): where the steps (word, root) lead in the end. Each pass doubles the way that every word has gone."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps

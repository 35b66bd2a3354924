"""Remove lines that a site repeats on many of its pages: menus, footers, notices.

A line is boilerplate on a host when the pages that contain it make up more than `ratio` of the
host's pages. Where one page has many copies, that holds for each of its lines too. So pages only count if they
have words of their own, which stand in no frequent line: a menu occurs on such pages, however little else they
hold, while a copy, exact or slightly changed, adds next to nothing to the frequent lines and keeps its text.

Lines are compared after trimming white space, by 64-bit hash. Counting combines map-side, so a host with a
third of all pages only adds partial counts. The lists of a host hold at most (mean distinct lines per page) / ratio
lines, whatever its size. They are stored before pages meet them: Spark then knows their size, and sends them to the
pages if they are small or else splits the pages of a large host over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.tables import free_name, read_corpus_table, stage

BLANKS = " \t\r\f\v"


def _line_key(line: Column) -> Column:
    """Hash of a trimmed line; NULL for a blank one, which is never boilerplate."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _words(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    return F.array_distinct(F.transform(F.filter(F.split(text, r"\s+"), lambda word: word != ""), lambda word: F.xxhash64(word)))


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.05,
                      min_pages: int = 3, own_words: float = 1 / 7) -> DataFrame:
    """One row per host that has boilerplate: `host` and `line_keys`, the hashes of those lines.

    A line counts once per page, and only on pages that have a share of at least `own_words` of their distinct
    words outside all frequent lines. The default is what texts differ in at least whose 5-word shingles are less
    than 75% alike. Lines on fewer than `min_pages` pages are kept even on small hosts, where one page is already a
    large share. Pages without a host belong to no site.
    """
    known = pages.select(F.col(host).alias("host"), F.col(text).alias("text")).where(F.col("host").isNotNull())
    totals = known.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    keys = F.filter(F.array_distinct(F.transform(F.split("text", "\n"), _line_key)), lambda key: key.isNotNull())
    counts = known.select("host", F.explode(keys).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"))
    common = counts.where(F.col("with_line") >= min_pages).join(totals, "host").where(F.col("with_line") > F.lit(ratio) * F.col("pages"))
    frequent = stage(common.groupBy("host").agg(F.collect_set("line").alias("frequent")), "frequent_lines")

    # the words of the frequent lines, from one page that has each
    met = known.join(frequent, "host").select("host", F.explode(F.filter(F.split("text", "\n"), lambda line: F.array_contains("frequent", _line_key(line)))).alias("line"))
    one = met.groupBy("host", _line_key(F.col("line")).alias("key")).agg(F.min("line").alias("line"))
    words = one.select("host", F.explode(_words(F.col("line"))).alias("word")).groupBy("host").agg(F.collect_set("word").alias("known_words"))
    lists = stage(frequent.join(words, "host"), "frequent_words")

    # count the frequent lines again, over pages with words of their own
    page = known.join(lists, "host").select("host", F.array_intersect("frequent", keys).alias("keys"), _words(F.col("text")).alias("words"), "known_words")
    own = page.where((F.size("keys") == 0) | (F.size(F.array_except("words", "known_words")) >= F.lit(own_words) * F.size("words")))
    # a NULL line counts the pages themselves
    again = stage(own.select("host", F.explode(F.concat("keys", F.array(F.lit(None).cast("bigint")))).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line")), "lines_on_own_pages")
    own_pages = again.where("line is null").select("host", F.col("with_line").alias("pages"))
    kept = again.where(F.col("line").isNotNull() & (F.col("with_line") >= min_pages)).join(own_pages, "host")
    return stage(kept.where(F.col("with_line") > F.lit(ratio) * F.col("pages")).groupBy("host").agg(F.collect_set("line").alias("line_keys")), "boilerplate")


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.05,
                     min_pages: int = 3, dropped_col: str = "n_dropped_lines") -> DataFrame:
    """`pages` with boilerplate lines removed from `text`, and the number removed in `dropped_col`.

    Every page stays, in its own row, even when all its lines go (its text is then empty). A NULL
    text stays NULL, and a page without a host keeps its text; both have 0 dropped lines. Blank
    lines stay. An input column named like `dropped_col` is replaced.
    """
    site, keys = free_name(pages, "_site"), free_name(pages, "_line_keys")
    found = boilerplate_lines(pages, host, text, ratio, min_pages).select(F.col("host").alias(site), F.col("line_keys").alias(keys))
    joined = pages.join(found, pages[host] == found[site], "left")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col(keys), _line_key(line)), F.lit(False)))
    clean = F.when(F.col(keys).isNull() | F.col(text).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    left = free_name(pages, "_kept_lines")
    n_dropped = F.when(F.col(keys).isNull() | F.col(text).isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
    out = joined.withColumn(left, n_dropped).withColumn(text, clean)
    return out.withColumn(dropped_col, F.col(left)).select(*pages.columns, *([dropped_col] if dropped_col not in pages.columns else []))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its site's boilerplate lines removed; `source` names the site."""
    documents = read_corpus_table(spark, folder, "documents")
    return drop_boilerplate(documents).select("doc_id", "source", "n_dropped_lines", "text")

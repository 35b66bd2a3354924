"""Find secrets with regular expressions behind an inverted index of trigrams.

Each rule's expression is turned into a Boolean query over trigrams that every match must contain.
An inverted index (trigram -> documents) answers the queries by intersecting postings, and only the
candidates run the rule's expression. A rule without mandatory trigrams scans every text.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.tables import free_name, read_corpus_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression in syntax that Java and Python share.

    Matches of `pattern` count only if `whole`, where given, matches them from start to end. A match
    that fails still uses up its text.
    """

    kind: str
    pattern: str
    whole: str | None = None


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]%s)"""
# For the last two, a minimum length inside the greedy run keeps the same matches as filtering after the
# match. A short assigned value may itself be a keyword, so there the length is checked after the match.
BASE_RULES = (
    Rule("assign", ASSIGNED % "+", ASSIGNED % "{12,}"),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES
MOST_STRINGS = 64  # a part that can spell more strings than this counts as free text


def _spelled(items) -> tuple[list[list[str]], list[str] | None]:
    """(constraints met so far, every string the items can spell, or None if they are too many)."""
    parts: list[list[str]] = []
    now: list[str] = [""]
    for op, arg in items:
        name, strings = str(op), None
        if name == "LITERAL":
            strings = [chr(arg)]
        elif name == "AT":
            strings = [""]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            strings = [chr(a) for _, a in arg]
        elif name == "SUBPATTERN":
            inner, strings = _spelled(arg[3])
            parts += inner
        elif name == "BRANCH":
            each = [_spelled(branch) for branch in arg[1]]
            if not any(inner for inner, _ in each) and all(s for _, s in each):
                strings = [x for _, s in each for x in s]
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, repeated = arg
            inner, s = _spelled(repeated)
            if least:
                parts += inner
            if s and not inner and most <= 4:
                strings = ["".join(x) for k in range(least, most + 1) for x in product(s, repeat=k)]
        if strings is None or len(now) * len(strings) > MOST_STRINGS:
            parts.append(now)
            now = [""]
            if strings and len(strings) <= MOST_STRINGS:
                now = strings
        else:
            now = [a + b for a in now for b in strings]
    return (parts, now) if not parts else (parts + [now], None)


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """AND over parts, OR over a part's strings, AND over a string's lower-case trigrams.

    An empty list means that some match may contain no fixed trigram at all.
    """
    parts, strings = _spelled(_parser.parse(pattern))
    query = []
    for part in parts + ([strings] if strings else []):
        strings = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in part}
        # a string whose trigrams include another's adds nothing to the OR
        trigrams = sorted(sorted(s) for s in strings if not any(other < s for other in strings))
        if all(trigrams) and trigrams not in query:
            query.append(trigrams)
    return query


def trigram_postings(texts: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index over `trigrams`: one (trigram, document key) row per posting."""
    folded = texts.select(F.col(key).alias("key"), F.lower(F.col(text)).alias("folded"))
    found = folded.select("key", F.array(*[F.contains("folded", F.lit(t)) for t in trigrams]).alias("found"))
    named = F.arrays_zip("found", F.array(*[F.lit(t) for t in trigrams]).alias("trigram"))
    return found.select("key", F.explode(F.filter(named, lambda x: x["found"])["trigram"]).alias("trigram"))


def candidates(texts: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, rules): documents whose postings satisfy a rule's query, with the kinds of those rules."""
    spark = texts.sparkSession
    terms = [
        (rule.kind, p, a, t, len(alternative), len(query))
        for rule in rules for query in [trigram_query(rule.pattern)]
        for p, part in enumerate(query) for a, alternative in enumerate(part) for t in alternative
    ]
    if not terms:
        return texts.select(F.col(key).alias("key"), F.array().cast("array<string>").alias("rules")).limit(0)
    # one row per trigram of the rules' queries, whatever the corpus
    queries = F.broadcast(spark.createDataFrame(terms, "kind string, part int, alternative int, trigram string, needs int, parts int"))
    postings = trigram_postings(texts, key, text, sorted({t[3] for t in terms}))
    strings = postings.join(queries, "trigram").groupBy("key", "kind", "parts", "part", "alternative", "needs").agg(F.countDistinct("trigram").alias("n"))
    met = strings.where("n = needs").groupBy("key", "kind", "parts").agg(F.countDistinct("part").alias("n")).where("n = parts")
    return met.groupBy("key").agg(F.collect_set("kind").alias("rules"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _running_totals(numbers: Column, block: int = 512) -> Column:
    """Totals up to and including each number, through sums of blocks so that long arrays stay fast."""
    positions = lambda count: F.sequence(F.lit(0), count - 1)
    of = lambda i: F.floor(i / block).cast("int")

    def within(sums: Column) -> Column:
        before = F.transform(positions(F.size(sums)), lambda b: _sum(F.slice(sums, F.lit(1), b)))
        return _let(before, lambda earlier: F.transform(
            positions(F.size(numbers)), lambda i: F.get(earlier, of(i)) + _sum(F.slice(numbers, of(i) * block + 1, i % block + 1))))

    return _let(F.transform(positions(of(F.size(numbers) - 1) + 1), lambda b: _sum(F.slice(numbers, b * block + 1, F.lit(block)))), within)


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) for the leftmost matches that don't overlap and that the rule
    counts; ends are exclusive.

    Positions count code points. They follow from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda strings: F.transform(strings, lambda s: F.char_length(s).cast("bigint"))

    def spans(matches: Column) -> Column:
        gaps = F.slice(lengths(F.split(text, rule.pattern)), 1, F.size(matches))
        ends = lambda own: _running_totals(F.zip_with(gaps, own, lambda g, m: g + m))
        found = _let(lengths(matches), lambda own: F.zip_with(ends(own), own, lambda end, n: F.struct(
            (end - n).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))))
        if rule.whole is None:
            return found
        counted = F.zip_with(found, matches, lambda span, match: F.when(F.rlike(match, F.lit(f"^(?:{rule.whole})$")), span))
        return F.filter(counted, lambda span: span.isNotNull())

    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, spans(m)).otherwise(none))


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, spans_col: str = "secrets") -> DataFrame:
    """`docs` with all secrets of each whole text as an array of (start, order, end, kind), by start.

    Every row stays, repeated rows too. A NULL or empty text has no secrets. `order` is the rule's
    place in `rules` and orders spans that start together. A column named `spans_col` is replaced.
    """
    key, found, whole = free_name(docs, "_key"), free_name(docs, "_rules"), free_name(docs, "_text")
    # equal rows share a key: their postings agree, and the join finds both
    keyed = docs.withColumn(whole, F.coalesce(F.col(text), F.lit(""))).withColumn(key, F.xxhash64(*docs.columns))
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    hits = candidates(keyed, key, whole, indexed).select(F.col("key").alias(key), F.col("rules").alias(found))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    each = [
        F.when(F.array_contains(found, rule.kind), match_spans(F.col(whole), rule, i)).otherwise(none) if rule in indexed
        else match_spans(F.col(whole), rule, i)
        for i, rule in enumerate(rules)
    ]
    out = keyed.join(hits, key, "left").withColumn(spans_col, F.array_sort(F.flatten(F.array(*each))))
    return out.select(*dict.fromkeys([*docs.columns, spans_col]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the three base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(read_corpus_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda i: F.size(F.filter("secrets", lambda s: s["order"] == i)).cast("bigint")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"),
    )

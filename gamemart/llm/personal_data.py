"""Find personal data in texts: a trained character tagger, next to exact expressions.

The expressions find well-formed e-mail addresses, IP addresses, card and phone numbers. The tagger
adds the ones that people write differently, such as `jane (at) mail.org` or a phone number without
its country code. It reads overlapping windows; where windows disagree, the one in which a span lies
farther from the edge decides. Every kind of span holds a digit or an at sign, so only windows that
hold either, or a part of the address around an at sign, are read.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.char_tagger import PADDING, CharTagger, encode
from gamemart.llm.tables import free_name, read_corpus_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, OVERLAP = 96, 48
WINDOWS_AT_ONCE = 512
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from all, so a match starts where a run does.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]")
CLUE = re.compile(r"[0-9@]|\((?:at|AT)\)")
DIGIT, AT = re.compile(r"[0-9]"), re.compile(r"@|\((?:at|AT)\)")
BEFORE_AT = re.compile(r" ?[\w.%+-]*")  # on the reversed text
AFTER_AT = re.compile(r" ?[\w-]*(?:(?:\.| \(dot\) )[\w-]+)*")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,exact:boolean>>"


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _valid(kind: str, span: str) -> bool:
    digits = NOT_DIGITS.sub("", span)
    if kind == "ip":
        return all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in span.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of well-formed personal data, by start."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for number, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if _valid(KINDS[number], m[0])]
    return sorted(found)


def labelled_examples(count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of invented prose around invented personal data, with a tag per character (0: none)."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda low=2, high=10: "".join(rng.choice("eeeaaoinrstlhducmpgbfvkwyzxéèüñ") for _ in range(rng.randint(low, high)))
    name = lambda: rng.choice([word(), f"{word()}.{digits(2)}", f"{word()}_{word()}", word() + digits(3)]).encode("ascii", "ignore").decode() or "a"

    def email() -> str:
        at, dot = rng.choice([("@", "."), ("@", "."), (" @ ", "."), (" (at) ", "."), ("(at)", "."), (" (at) ", " (dot) ")])
        return name() + at + name().replace("_", "-") + dot + rng.choice(["com", "org", "example.com", "net", "de"])

    def card() -> str:
        number = digits(15)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return rng.choice(["", " ", "-", "."]).join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice(["+1 ", "+44 ", "+49-", "", "", "00"]) + rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}"])

    makers = (email, lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), card, phone)
    others = (lambda: digits(rng.randint(1, 9)), lambda: digits(rng.randint(20, 30)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
              lambda: f"{digits(1)}.{digits(2)}", lambda: hashlib.sha1(digits(9).encode()).hexdigest(), lambda: "@" + word(), lambda: f"${digits(3)},{digits(3)}.{digits(2)}")
    x, y = np.full((WINDOW, count), PADDING), np.zeros((WINDOW, count), dtype=np.int64)
    for i in range(count):
        text, tags = "", []
        while len(text) < 2 * WINDOW:
            draw = rng.random()
            kind = rng.randrange(4) if draw < 0.12 else None
            piece = makers[kind]() if kind is not None else rng.choice(others)() if draw < 0.25 else word().capitalize() if draw < 0.3 else word()
            end = rng.choice([" ", " ", " ", " ", ". ", ", ", "\n", "*** "])
            text, tags = text + piece + end, tags + [0 if kind is None else kind + 1] * len(piece) + [0] * len(end)
        start = rng.randrange(WINDOW)
        x[:, i], y[:, i] = encode(text)[start:start + WINDOW], tags[start:start + WINDOW]
    return x, y


def train_tagger(examples: int = 3000, seed: int = 0) -> CharTagger:
    """A tagger fitted on `examples` labelled windows; the same seed gives the same model."""
    return CharTagger(len(KINDS) + 1, seed=seed).fit(*labelled_examples(examples, seed), seed=seed)


def _holding(first: int, last: int) -> range:
    """Starts of the windows that hold any place from `first` to `last`."""
    step = WINDOW - OVERLAP
    return range(max(0, (first - WINDOW) // step * step + step), last + 1, step)


def _windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit, an at sign or a part of the address around one."""
    starts: set[int] = set()
    digit = DIGIT.search(text)
    while digit:
        own = _holding(digit.start(), digit.start())
        starts.update(own)
        digit = DIGIT.search(text, own[-1] + WINDOW - OVERLAP)  # digits before that are in the same windows
    end = 0
    for at in AT.finditer(text):
        before = BEFORE_AT.match(text[end:at.start()][::-1]).end()
        starts.update(_holding(at.start() - before, AFTER_AT.match(text, at.end()).end() - 1))
        end = at.end()
    return sorted(starts)


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind number, end) of the tagger's spans per text, agreed over overlapping windows."""
    where = [(i, start) for i, text in enumerate(texts) for start in _windows(text)]
    votes: list[dict[int, tuple[int, int]]] = [{} for _ in texts]  # character -> (distance from the window's edge, tag)
    for k in range(0, len(where), WINDOWS_AT_ONCE):
        part = where[k:k + WINDOWS_AT_ONCE]
        x = np.full((WINDOW, len(part)), PADDING)
        for j, (i, start) in enumerate(part):
            own = encode(texts[i][start:start + WINDOW])
            x[:len(own), j] = own
        tags = tagger.decode(x)
        for place, j in zip(*np.nonzero(tags)):
            i, start = part[j]
            edge = min(place if start else WINDOW, WINDOW - 1 - place)
            if place + start < len(texts[i]) and edge >= OVERLAP // 2 - 1:  # another window has it farther from its edge
                votes[i][int(place + start)] = max(votes[i].get(int(place + start), (-1, 0)), (int(edge), int(tags[place, j])))
    out = []
    for text, tags in zip(texts, votes):
        spans, start, last = [], None, None
        for place in [*sorted(tags), None]:
            if start is not None and (place is None or place != last + 1 or tags[place][1] != tags[start][1]):
                spans.append((start, tags[start][1] - 1, last + 1))
                start = None
            start, last = place if start is None else start, place
        out.append([s for s in spans if _plausible(text[s[0]:s[2]], s[1])])
    return out


def _plausible(span: str, kind: int) -> bool:
    """The exact check of a tagged span."""
    if span != span.strip() or KINDS[kind] == "ip" and not IP.fullmatch(span):
        return False
    if KINDS[kind] == "email":
        return bool(re.fullmatch(r"[\w.%+-]+ ?(?:@|\((?:at|AT)\)) ?[\w-]+(?:(?:\.| \(dot\) )[\w-]+)+", span))
    return not (KINDS[kind] == "phone" and not re.search(r"[ ().-]", span)) and _valid(KINDS[kind], span)


def find_personal_data(docs: DataFrame, tagger: CharTagger, text: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """`docs` with all spans of each whole text as (kind, start, end, exact), by start.

    Positions count code points; ends are exclusive. `exact` marks well-formed spans; a tagged span
    that overlaps one is left out. A NULL or empty text has no spans. Every row stays, and a column
    named `spans_col` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[] for _ in texts]
        clues = [(i, t) for i, t in enumerate(texts) if t and CLUE.search(t)]
        for (i, t), tagged in zip(clues, tagged_spans([t for _, t in clues], shared.value)):
            exact, starts, n = exact_spans(t), [], 0
            covered = sorted((a, b) for a, _, b in exact)
            for s in tagged:
                while n < len(covered) and covered[n][0] < s[2]:
                    starts.append(covered[n][1])
                    n += 1
                if max(starts[-4:], default=0) <= s[0]:
                    out[i].append({"kind": KINDS[s[1]], "start": s[0], "end": s[2], "exact": False})
            out[i] += [{"kind": KINDS[k], "start": a, "end": b, "exact": True} for a, k, b in exact]
            out[i].sort(key=lambda s: (s["start"], KINDS.index(s["kind"]), s["end"]))
        return pd.Series(out, dtype=object)

    name = free_name(docs, "_spans")
    return docs.withColumn(name, find(F.col(text))).withColumn(spans_col, F.col(name)).select(*dict.fromkeys([*docs.columns, spans_col]))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and a digest of well-formed spans, and all spans as text."""
    found = find_personal_data(read_corpus_table(spark, folder, "documents").select("doc_id", "text"), train_tagger()).select("doc_id", "personal_data")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["exact"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
    base = joined(F.filter("personal_data", lambda s: s["exact"]))
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(base, 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))

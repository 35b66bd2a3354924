"""Byte-level BPE encoding and decoding by recursive SQL in DuckDB, one database inside each task.

Spark splits every text into words (pieces of the tokeniser's split pattern) and deals the texts to
tasks. A task keeps a DuckDB table of the words it has met. New words go through a recursive query:
token-position rows join the merge table, and every pass contracts each word's leftmost pair of
lowest rank, until no pair merges. An ordered aggregation over the vocabulary decodes the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.tables import free_name, read_corpus_table

# White space as the tokeniser sees it: the characters with the Unicode property White_Space.
SPACE = r"\t-\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
MOST_WORDS = 1_000_000  # words a task's table holds before it starts anew; bounds memory, not results

# `spot` numbers the letters of all words: 64 places a word, so one sort puts every token beside its next.
ENCODE = """
with recursive step as (
    select word * 64 + place as spot, token, true as open from start
    union all
    (with pairs as (
        select spot, token, lead(token) over (order by spot) as next_token, lead(spot) over (order by spot) as next_spot from step where open
    ), ranked as (
        select p.spot, p.spot // 64 as word, p.token, p.next_spot, m.token as merged
        from pairs p left join merges m on m.pair = case when p.next_spot // 64 = p.spot // 64 then p.token * 4294967296 + p.next_token end
    ), best as (
        -- the merged token's rank, then the place: their minimum is the leftmost pair of lowest rank
        select word, min(merged * 64 + spot % 64) as priority, arg_min(next_spot, merged * 64 + spot % 64) as gone
        from ranked where merged is not null group by word
    )
    select r.spot, case when r.spot % 64 = b.priority % 64 then b.priority // 64 else r.token end, b.word is not null
    from ranked r left join best b on b.word = r.word
    where b.word is null or r.spot <> b.gone)
)
select spot // 64 as word, spot % 64 as place, token from step where not open
"""

# The pairs of the lowest rank never overlap a later, lower one, so a pass may contract all of them:
# a word of many thousand letters then takes as many passes as it uses ranks, not letters. Where such
# pairs overlap (a run of one token), every second one joins, from the left.
ENCODE_LONG = """
with recursive step as (
    select 0 as pass, word, place, token, true as open from start
    union all
    (with pairs as (
        select pass, word, place, token, lead(token) over w as next_token
        from step where open window w as (partition by word order by place)
    ), ranked as (
        select p.pass, p.word, p.place, p.token, m.token as merged, min(m.token) over (partition by p.word) as lowest
        from pairs p left join merges m on m.first = p.token and m.second = p.next_token
    ), runs as (
        select *, coalesce(merged = lowest, false) as hit, max(case when merged = lowest then null else place end) over (partition by word order by place) as before
        from ranked
    ), numbered as (
        select *, hit and row_number() over (partition by word, before order by place) % 2 = cast(before is null as int) as joins from runs
    ), kept as (
        select *, coalesce(lag(joins) over (partition by word order by place), false) as gone from numbered
    )
    select pass + 1, word, place, case when joins then merged else token end, lowest is not null from kept where not gone)
)
select word, place, token from step where not open
"""
LONG_WORD = 64  # bytes


class WordCoder:
    """Encodes and decodes distinct words; `ranks` are the lines of a rank file."""

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bytes = np.array([vocabulary[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = [
            (vocabulary[token[:i]], vocabulary[token[i:]], rank) for token, rank in vocabulary.items()
            for i in range(1, len(token)) if token[:i] in vocabulary and token[i:] in vocabulary
        ]
        first, second, merged = (pa.array(x, pa.int64()) for x in zip(*merges))
        self.db = duckdb.connect()
        self.db.execute("set threads = 1")
        pair = pc.add(pc.multiply(first, 1 << 32), second)
        self._table("merges", {"first": first, "second": second, "pair": pair, "token": merged})
        self._table("vocabulary", {"token": pa.array(vocabulary.values(), pa.int32()), "piece": pa.array(vocabulary.keys(), pa.binary())})
        self._clear()

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids: list[str] = []
        self.sizes: list[int] = []
        self.decoded: list[bytes] = []

    def _encode(self, words: list[bytes]) -> None:
        """Add words to the known ones, with their ids as text, their number and the decoded bytes."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        places = np.arange(len(raw)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self._table("words", {"word": pa.array(np.arange(len(words)), pa.int64()), "piece": pa.array(words, pa.binary())})
        self._table("letters", {"word": pa.array(np.repeat(np.arange(len(words)), lengths), pa.int64()), "place": pa.array(places, pa.int64()), "token": pa.array(self.bytes[raw], pa.int64())})
        # a word that is a token itself needs no merging
        self.db.execute("create or replace table whole as select w.word, 0::bigint as place, v.token::bigint as token from words w join vocabulary v using (piece)")
        self.db.execute("create or replace table tokens as select * from whole")
        for query, size in ((ENCODE, "<="), (ENCODE_LONG, ">")):
            self.db.execute(f"""create or replace table start as select l.* from letters l join words w using (word)
                where octet_length(w.piece) {size} {LONG_WORD} and l.word not in (select word from whole)""")
            self.db.execute(f"insert into tokens {query}")
        rows = self.db.execute("""
            select string_agg(t.token::varchar, ' ' order by t.place) as ids, count(*) as n, list(v.piece order by t.place) as pieces
            from tokens t join vocabulary v using (token) group by t.word order by t.word
        """).fetchall()
        for word, (ids, n, pieces) in zip(words, rows, strict=True):
            self.known[word] = len(self.ids)
            self.ids.append(ids)
            self.sizes.append(n)
            text = b"".join(pieces)
            self.decoded.append(word if text == word else text)  # one copy of equal bytes

    def places(self, words: pa.Array) -> np.ndarray:
        """For each word, its place in `ids`, `sizes` and `decoded`."""
        distinct = words.cast(pa.binary()).dictionary_encode()
        values = distinct.dictionary.to_pylist()
        if len(self.known) + len(values) > MOST_WORDS:
            self._clear()
        if new := [w for w in values if w not in self.known]:
            self._encode(new)
        return np.array([self.known[w] for w in values], dtype=np.int64)[distinct.indices.to_numpy()]


CODERS: dict[str, WordCoder] = {}  # one per worker process: later tasks start with the words of earlier ones


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", prefix: str = "bpe_") -> DataFrame:
    """`docs` with the token ids of each whole text and the text decoded from them.

    New columns, which replace ones of the same name: `<prefix>ids` (the ids, joined by a space),
    `<prefix>n_tokens` and `<prefix>decoded` (bytes). A NULL or empty text has no tokens. Strings of
    special tokens are ordinary text.
    """
    return _coded(docs, ranks_file, text, {f"{prefix}ids": "string", f"{prefix}n_tokens": "bigint", f"{prefix}decoded": "binary"}, lambda ids, n, raw: (ids, n, raw))


def _coded(docs: DataFrame, ranks_file: str, text: str, columns: dict[str, str], result) -> DataFrame:
    spark = docs.sparkSession
    ranks = bytes(spark.read.format("binaryFile").load(ranks_file).first()["content"]) if "://" in ranks_file else open(ranks_file, "rb").read()
    shared, label = spark.sparkContext.broadcast(ranks), hashlib.sha256(ranks).hexdigest()
    words = free_name(docs, "_words")
    kept = [c for c in docs.columns if c.lower() not in {x.lower() for x in columns}]
    split = docs.select(*kept, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPLIT), F.lit(0)).alias(words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = CODERS.get(label) or CODERS.setdefault(label, WordCoder(shared.value))
        for whole in batches:
            for batch in (whole.slice(i, 1024) for i in range(0, whole.num_rows, 1024)):
                lists = batch.column(batch.num_columns - 1)
                ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                found, rows, start = coder.places(lists.flatten()).tolist(), [], 0
                for end in ends.tolist():
                    own = found[start:end]
                    rows.append(result(" ".join([coder.ids[i] for i in own]), sum([coder.sizes[i] for i in own]), b"".join([coder.decoded[i] for i in own])))
                    start = end
                kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
                new = [pa.array([r[i] for r in rows], kinds[t]) for i, t in enumerate(columns.values())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*kept, *columns])

    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"`{c}` {t}" for c, t in columns.items())])
    return split.mapInArrow(scan, fields)


def token_digests(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """`docs` with `n_tokens` and SHA-256 digests of the ids (as text) and of the decoded bytes."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return _coded(docs, ranks_file, text, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
                  lambda ids, n, raw: (n, digest(ids.encode()), digest(raw)))


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for every document.

    The rank file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")

"""Byte-pair encoding as recursive queries over tables of tokens and merges.

Each Spark task keeps an in-memory DuckDB with two tables: the vocabulary, and
every pair of its entries that together make another entry, with that entry's
rank.  The words of the task's texts become rows of (word, place, token), one
per byte at first.  A recursive query joins neighbouring tokens with the merge
table and contracts, in each word, the pair of lowest rank from left to right,
until no word has a pair left.  An ordered aggregation puts texts together
again from their ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.texts import map_texts
from tarmac.sources.tables import read_table

# A text is split into words by this pattern, and each word is encoded by itself.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space between two words: what stands before it and what begins with it can be split separately.
SEAM = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
# Characters of text, bytes of words and tokens that are worked on at a time.
SECTION_CHARS = 4_000_000
QUERY_BYTES = 2_000_000
QUERY_TOKENS = 1_000_000
# Characters of remembered words, each counted with 20 more; a worker starts anew beyond that.
REMEMBERED_CHARS = 24_000_000

MERGES = """CREATE TABLE merges AS
SELECT first.token, second.token AS follower, whole.token AS made
FROM (SELECT token, bytes, unnest(range(1, length(bytes))) AS cut FROM vocabulary) whole
JOIN vocabulary first ON first.bytes = substr(whole.bytes, 1, whole.cut)
JOIN vocabulary second ON second.bytes = substr(whole.bytes, whole.cut + 1)"""

# A merge never brings about a pair of lower rank, as each entry of the vocabulary encodes to itself.
# So all places where a word has its lowest pair can be contracted in one round; where they overlap
# (in a run of equal tokens), every second one is.
CONTRACT = """WITH RECURSIVE steps AS (
  SELECT 0 AS round, word, place, token FROM spelled
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT round, word, token, (row_number() OVER line)::INT AS place,
            CASE WHEN lead(word) OVER line = word THEN lead(token) OVER line END AS follower
     FROM steps WINDOW line AS (ORDER BY place)),
   ranked AS MATERIALIZED (SELECT word, place, made FROM pairs JOIN merges USING (token, follower)),
   lowest AS (SELECT word, min(made) AS made FROM ranked GROUP BY word),
   hits AS (SELECT place, made, place - row_number() OVER (ORDER BY place) AS run FROM ranked JOIN lowest USING (word, made)),
   contracted AS MATERIALIZED (
     SELECT place, made FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY place) AS nth FROM hits) WHERE nth % 2 = 1)
   SELECT round + 1, word, place, coalesce(made, token)
   FROM pairs LEFT JOIN contracted USING (place)
   WHERE word IN (SELECT word FROM lowest) AND place - 1 NOT IN (SELECT place FROM contracted)))
SELECT word, token FROM steps JOIN (SELECT word, max(round) AS round FROM steps GROUP BY word) USING (word, round)
ORDER BY word, place"""

DECODE = """SELECT part, string_agg(bytes, '' ORDER BY place) AS bytes
FROM encoded JOIN vocabulary USING (token) GROUP BY part"""


def sections(text: str) -> Iterator[str]:
    """A long text in pieces that can be split into words separately."""
    start = 0
    while len(text) - start > SECTION_CHARS:
        seam = SEAM.search(text, start + SECTION_CHARS)
        if seam is None:
            break
        yield text[start:seam.start()]
        start = seam.start()
    yield text[start:]


class MergeTables:
    """Encodes and decodes texts with the ranks of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        ranks = {base64.b64decode(entry): int(rank) for entry, rank in entries}
        self.tables = duckdb.connect(config={"threads": 1, "memory_limit": "700MB", "temp_directory": ""})
        # One character per byte, since text functions work on characters.
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()),
                               "bytes": [entry.decode("latin-1") for entry in ranks]})
        self.tables.register("ranks", vocabulary)
        self.tables.execute("CREATE TABLE vocabulary AS SELECT * FROM ranks")
        self.tables.execute(MERGES)
        self.byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        # Which bytes stand side by side in any entry; no token spans two others.
        self.adjacent = np.zeros((256, 256), bool)
        for entry in ranks:
            codes = np.frombuffer(entry, np.uint8)
            self.adjacent[codes[:-1], codes[1:]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def contract(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        spelled = [word.encode() for word in words]
        codes = np.frombuffer(b"".join(spelled), np.uint8)
        ends = np.cumsum([len(word) for word in spelled])
        begins = np.zeros(len(codes), bool)
        begins[0] = True
        begins[1:] = ~self.adjacent[codes[:-1], codes[1:]]
        begins[ends[:-1]] = True
        parts = np.cumsum(begins) - 1
        table = pa.table({"word": parts.astype(np.int32), "place": np.arange(1, len(codes) + 1, dtype=np.int32),
                          "token": self.byte_tokens[codes]})
        self.tables.register("spelled", table)
        found = self.tables.sql(CONTRACT).to_arrow_table()
        ids = found.column("token").to_numpy().astype("<u4").tobytes()
        upto = np.searchsorted(found.column("word").to_numpy(), parts[ends - 1], side="right") * 4
        return [ids[start:end] for start, end in zip([0, *upto[:-1].tolist()], upto.tolist())]

    def learn(self, words: set[str]) -> None:
        """Make sure that the ids of all ``words`` are known."""
        missing = words - self.known.keys()
        if self.held > REMEMBERED_CHARS:
            self.known.clear()
            self.held, missing = 0, words
        batch, size = [], 0
        for word in missing:
            batch.append(word)
            size += len(word)
            if size >= QUERY_BYTES:
                self.known.update(zip(batch, self.contract(batch)))
                batch, size = [], 0
        if batch:
            self.known.update(zip(batch, self.contract(batch)))
        self.held += sum(map(len, missing)) + 20 * len(missing)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0

        def finish() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for number, words in waiting:
                ids[number].append(b"".join(map(self.known.__getitem__, words)))
            waiting.clear()

        for number, text in enumerate(texts):
            for section in sections(text):
                waiting.append((number, WORD.findall(section)))
                size += len(section)
                if size >= SECTION_CHARS:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in ids]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        ends = np.cumsum([0, *(len(each) // 4 for each in ids)])
        decoded: list[list[bytes]] = [[] for _ in ids]
        for start in range(0, len(tokens), QUERY_TOKENS):
            place = np.arange(start, min(start + QUERY_TOKENS, len(tokens)))
            owner = np.searchsorted(ends, place, side="right") - 1
            self.tables.register("encoded", pa.table({"part": owner.astype(np.int32), "place": (place - start).astype(np.int32),
                                                      "token": tokens[place]}))
            found = self.tables.sql(DECODE).to_arrow_table()
            for part, text in zip(found.column("part").to_pylist(), found.column("bytes").to_pylist()):
                decoded[part].append(text.encode("latin-1"))
        return [b"".join(parts) for parts in decoded]


@lru_cache(maxsize=2)
def merge_tables(path: str) -> MergeTables:
    """The tables of a vocabulary file, built once in each Python worker."""
    return MergeTables(path)


def ranks_file(folder: str | None = None) -> str:
    """The ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_by_queries(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text as little-endian 32-bit integers.

    A null or empty text has no ids.  Repeated rows give repeated results;
    columns other than doc_id and text are not read.
    """
    return map_texts(docs, lambda texts: {"ids": merge_tables(ranks).encode(texts)}, "ids binary")


def round_trip_by_queries(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded, then decoded from its ids.

    Rows are treated as in :func:`encode_by_queries`.  Equal digests of texts
    and decoded texts show that nothing was lost.
    """
    def columns(texts: list[str]) -> dict:
        tables = merge_tables(ranks)
        ids = tables.encode(texts)
        return {"n_tokens": [len(each) // 4 for each in ids],
                "ids_sha256": [hashlib.sha256(each).hexdigest() for each in ids],
                "decoded_sha256": [hashlib.sha256(each).hexdigest() for each in tables.decode(ids)]}

    return map_texts(docs, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoding round trip of every document with the ranks in TOKENIZER_DIR."""
    return round_trip_by_queries(read_table(spark, data_dir, "documents"), ranks_file())

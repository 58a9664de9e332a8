"""Recursive merge queries against the tiktoken library."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from tarmac.llm import merge_tables
from tarmac.llm.merge_tables import MergeTables, encode_by_queries, ranks_file, round_trip_by_queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(ranks_file(), "rb") as file:
        ranks = {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def invent(draw):
    pools = ["ab ", "aaaa b\n\t ", "the fox's don't 're 12 3456 .,;!?=-_", "éèüñßçøÅ ", "日本語中文字符 ", "\x00\x1c\x1f\x85\xa0  a", "😀👍🏽 "]
    return "".join(draw.choice(draw.choice(pools)) for _ in range(draw.randint(0, 40)))


def test_ids_and_bytes_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(merge_tables, "SECTION_CHARS", 500)
    monkeypatch.setattr(merge_tables, "QUERY_TOKENS", 700)
    monkeypatch.setattr(merge_tables, "REMEMBERED_CHARS", 4000)
    draw = random.Random(7)
    texts = [invent(draw) for _ in range(3000)] + ["", " " * 5000, "a" * 9000, "word " * 3000, "=" * 2001 + "x", "<|endoftext|>"]
    tables = MergeTables(ranks_file())
    ids = tables.encode(texts)
    assert [np.frombuffer(each, "<u4").tolist() for each in ids] == [library.encode_ordinary(text) for text in texts]
    assert tables.decode(ids) == [text.encode() for text in texts]


def test_rows_without_text_have_no_ids(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 5), (3, "a b", 5)], "doc_id bigint, text string, n_tokens int")
    found = sorted((row["doc_id"], row["n_tokens"]) for row in round_trip_by_queries(docs, ranks_file()).collect())
    assert found == [(1, 0), (1, 0), (2, 0), (3, 2)]
    assert encode_by_queries(docs.limit(0), ranks_file()).count() == 0

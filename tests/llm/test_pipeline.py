"""The stages of the corpus pipeline one by one, on documents made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline as pipeline
from tarmac.llm.bpe import encoder, tokenizer_file

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(draw, size, start="w"):
    return " ".join(f"{start}{''.join(draw.choices('abcdefgh', k=5))}" for _ in range(size))


def rows_of(texts):
    return [(number, text, "en", "web", None if text is None else len(text)) for number, text in texts]


@pytest.fixture(scope="module")
def item():
    return prose(random.Random(9), 30, "q")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, item):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, texts, data_dir):
    frame = stage(spark, spark.createDataFrame(rows_of(texts), DOCS), data_dir)
    assert frame.columns == list(pipeline.COLUMNS)
    return {row["doc_id"]: row for row in frame.collect()}


def test_documents_without_a_language_go(spark, data_dir):
    texts = [(1, "the house"), (2, "123 !"), (3, None), (4, ""), (5, "the end")]
    assert set(kept(pipeline.identify_language, spark, texts, data_dir)) == {1, 5}


def test_repeated_passages_go_and_clean_documents_stay(spark, data_dir):
    draw = random.Random(1)
    passage, own = prose(draw, 60), [prose(draw, 40) for _ in range(3)]
    found = kept(pipeline.remove_repeated_lines, spark, [(1, f"{own[0]}\n{passage}"), (2, f"{passage}\n{own[1]}"), (3, passage), (4, own[2])], data_dir)
    assert {number: row["text"] for number, row in found.items()} == {1: f"{own[0]}\n{passage}", 2: own[1], 4: own[2]}
    assert all(row["n_chars"] == len(row["text"]) for row in found.values())


def test_one_document_of_a_group_stays(spark, data_dir):
    draw = random.Random(2)
    first, second = prose(draw, 200), prose(draw, 200)
    texts = [(3, first), (1, first + " more"), (2, second), (2, second), (4, first)]
    assert set(kept(pipeline.keep_one_of_each_group, spark, texts, data_dir)) == {1, 2}


def test_copies_of_the_benchmark_go(spark, data_dir, item):
    draw = random.Random(3)
    texts = [(1, prose(draw, 90)), (2, f"{prose(draw, 50)} {item} {prose(draw, 50)}"), (3, prose(draw, 5))]
    assert set(kept(pipeline.remove_benchmark_copies, spark, texts, data_dir)) == {1, 3}


def test_ids_give_back_the_text(spark, data_dir):
    texts = [(1, "A house, 12 é"), (2, ""), (3, "漢字")]
    found = pipeline.encode_text(spark, spark.createDataFrame(rows_of(texts), DOCS), data_dir).collect()
    assert {row["doc_id"]: encoder(tokenizer_file()).decode(row["ids"]) for row in found} == dict(texts)
    assert all(row["n_tokens"] == len(np.frombuffer(row["ids"], "<u4")) for row in found)


def test_all_stages_in_a_row(spark, data_dir, item):
    draw = random.Random(4)
    story, passage = prose(draw, 150), prose(draw, 60)
    texts = [(1, story), (2, story), (3, f"{prose(draw, 40)} {item}"), (4, "12 34"), (5, None),
             (6, f"{prose(draw, 50)}\n{passage}"), (7, f"{passage}\n{prose(draw, 50)}")]
    spark.createDataFrame(rows_of(texts), DOCS).write.mode("overwrite").parquet(f"{data_dir}/documents.parquet")
    assert {row["doc_id"] for row in pipeline.run(spark, data_dir).collect()} == {1, 6, 7}
    spark.createDataFrame([], DOCS).write.mode("overwrite").parquet(f"{data_dir}/documents.parquet")
    assert pipeline.run(spark, data_dir).count() == 0

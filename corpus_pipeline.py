"""Clean a corpus step by step, from raw documents to token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import encode_documents, tokenizer_file
from tarmac.llm.contamination import find_benchmark_items
from tarmac.llm.language import NO_LANGUAGE, fit_language_model, label_languages
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.repeated_lines import delete_repeated_lines
from tarmac.session import new_work_path
from tarmac.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with ``lang`` set to it; texts without any letters go."""
    found = label_languages(docs, fit_language_model(docs), ("doc_id", "text", "source", "n_chars"))
    return found.where(F.col("lang_pred") != NO_LANGUAGE).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    found = delete_repeated_lines(docs)
    return (found.where((F.size("cut") == 0) | (F.trim(F.translate("text", "\n\t\r", "")) != ""))
            .withColumn("n_chars", F.when(F.size("cut") == 0, F.col("n_chars")).otherwise(
                F.length("text").cast(docs.schema["n_chars"].dataType))).select(*COLUMNS))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of each group of near-duplicates; of equal rows one."""
    groups = near_duplicates(docs).where("doc_id IS NULL OR doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(groups, docs["doc_id"].eqNullSafe(groups["doc_id"]), "left_semi")
    return kept.select(*COLUMNS).dropDuplicates(["doc_id", "text"])


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select(*COLUMNS)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the token ids of each document, as little-endian 32-bit integers."""
    return encode_documents(docs, tokenizer_file()).withColumn("n_tokens", F.octet_length("ids") / 4)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_copies),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each one stored before the next begins."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

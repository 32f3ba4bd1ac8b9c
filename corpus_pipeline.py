"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it left, written as Parquet and read again, so
a lost executor costs at most a part of one stage. All but the last return the
columns of ``documents``. The first keeps documents in a language that can be told, the
second one of each group of near-duplicates, the third cuts out passages that an
earlier document has, the fourth drops documents that hold benchmark items, and the
last writes their token ids in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.llm import decontaminate, language, packing, simhash, suffixes
from tallyrank.llm.ids import id_set
from tallyrank.llm.tokens import tokenizer_path
from tallyrank.llm.words import in_small_batches
from tallyrank.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rejected = id_set(language.document_languages(in_small_batches(docs)).where("rejected"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_of_each_group(in_small_batches(docs), shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return suffixes.without_repeats(in_small_batches(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.remove_contaminated(in_small_batches(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_documents(in_small_batches(docs), tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turn raw documents into packed training sequences.

The stages run in order, each over all that the one before kept.  Their
results are written as Parquet to the session's shared folder and read again,
so a later stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, near_duplicates, packing, quality, repeats
from tarmac.llm.paths import shared_folder
from tarmac.llm.tokens import tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    return repeats.remove_repeats(docs).where(F.col("text").rlike(r"\S")).select(*docs.columns)


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items; those that mostly consist of them go."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.remove_items(contamination.find_items(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids, with the documents that each is made of."""
    return packing.build_sequences(packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

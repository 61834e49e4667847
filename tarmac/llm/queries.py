"""The corpus operators applied to the tables of a folder, with results in digest form.

Each function takes the session and a folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    contamination,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    token_counts,
    token_files,
    urls,
    warc,
)
from tarmac.llm.paths import shared_folder
from tarmac.llm.tokens import tokenizer_path

SHARDS = 24
#: Texts of more tokens do not fit a training sequence.
TOKEN_LIMIT = 1024
#: Decided by hand; the model learns the rest from these.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.drop("ids")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    path = shared_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end=2)
    checksum = F.arrow_udf(token_files.checksum, "long")
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document, its source being its host."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages their addresses allow."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, a fifth of which is held out from training."""
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and list what the archives hold."""
    path = shared_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    read = warc.read_archives(spark, path)
    return read.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents out to shards whose counts differ by one at most."""
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, _table(spark, folder, "benchmark"))
    ends = F.transform("found.spans", lambda x, k: F.when(k % 2 == 1, x).otherwise(-x))
    hit = F.aggregate(ends, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "row.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return near_duplicates.link_documents(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages that an earlier one has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        *(F.col(f"_{c}").alias(c) for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")),
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training sequence."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))

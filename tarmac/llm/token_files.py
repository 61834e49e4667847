"""Binary token files with one compressed frame per document.

A folder holds ``blocks``, a Parquet table in ascending order of documents.
Each row is a block of documents: their ids, token counts and the offset of
each frame, then the frames back to back.  Frames are compressed one by one
with a zstandard dictionary that all share, so a short document is read
without its neighbours.  The dictionary lies beside the blocks, which name it
by its hash.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import encoder, share_tokenizer

#: Documents that the dictionary is trained on, and its size in bytes.
TRAINED_ON, DICTIONARY_BYTES = 2000, 64 << 10
BLOCK_BYTES = 4 << 20
BLOCKS = (
    "part int, tokens_before long, n_tokens long, first_doc long, last_doc long, dictionary string, "
    "doc_ids array<long>, lengths array<int>, offsets array<int>, frames binary"
)
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; empty where the samples are too few or too short to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of all texts, each followed by ``end``, in ascending order of ``doc_id``.

    Null or empty texts have the end id alone.  Rows without an id come first;
    rows that share an id lie next to each other.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    drawn = docs.where(F.length("text") > 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINED_ON)
    sample = drawn.select(F.substring("text", 1, 20_000).alias("text")).toLocalIterator()
    texts = pa.array([r["text"] for r in sample], pa.string())
    dictionary = train_dictionary([ids.astype("<u4", copy=False).tobytes() for ids in encoder(definition)(texts)])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, **_shared(dictionary))
        before = 0
        ids, lengths, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            known = [i for i in ids if i is not None]
            row = [TaskContext.get().partitionId(), before, sum(lengths), min(known, default=None)]
            row += [max(known, default=None), name, ids, lengths, offsets.tolist(), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names=names)

        names = [c.split()[0] for c in BLOCKS.split(", ")]
        kinds = [pa.int32(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        kinds += [pa.list_(pa.int32()), pa.binary()]
        for batch in batches:
            for key, found in zip(batch["doc_id"].to_pylist(), encoder(definition)(batch["text"]), strict=True):
                ids.append(key)
                lengths.append(len(found) + 1)
                frames.append(compressor.compress(np.append(found, np.uint32(end)).astype("<u4", copy=False)))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    before += sum(lengths)
                    ids, lengths, frames, held = [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian).

    With ``doc_ids``, only the blocks that may hold them are read, and only
    their frames are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    name, dictionary = stored["hash"], bytes(stored["dictionary"])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    base, starts = 0, {}
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        starts[row["part"]] = base
        base += row["n"]
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        low, high = min(wanted, default=0), max(wanted, default=-1)
        blocks = blocks.where((F.col("last_doc") >= low) & (F.col("first_doc") <= high))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_shared(dictionary))
        for batch in batches:
            for k in range(len(batch)):
                row = {c: batch[c][k] for c in batch.schema.names}
                if row["dictionary"].as_py() != name:
                    raise ValueError(f"a block of {path} needs dictionary {row['dictionary']}, not {name}")
                keys, lengths = row["doc_ids"].as_py(), np.array(row["lengths"].as_py(), np.int64)
                begin = starts[row["part"].as_py()] + row["tokens_before"].as_py() + np.cumsum(lengths) - lengths
                offsets, data = row["offsets"].as_py(), memoryview(row["frames"].as_buffer())
                chosen = [i for i, key in enumerate(keys) if wanted is None or key in wanted]
                for first in range(0, len(chosen), 1000):
                    some = chosen[first : first + 1000]
                    ids = [decompressor.decompress(data[offsets[i] : offsets[i + 1]]) for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([keys[i] for i in some], pa.int64()),
                            pa.array(begin[some]),
                            pa.array(lengths[some]),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return blocks.mapInArrow(frames, TOKENS)


def checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each value."""
    return pa.array([zlib.crc32(v.as_buffer()) for v in ids], pa.int64())

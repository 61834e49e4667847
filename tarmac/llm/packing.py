"""Pack tokenised documents into as few fixed-size training sequences as possible.

Only lengths matter for packing, so it is planned on the number of pieces of
each length, which is a small table at any scale.  Each kind of sequence is
filled greedily with the longest pieces that fit; then its smallest piece
gives way to the two waiting pieces that fill the gap more tightly.  The plan
is then carried out by joins, and the sequences are put together from the ids.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.llm.batches import give_back_memory, limit_batches
from tarmac.llm.paths import shared_folder
from tarmac.llm.tokens import encoder, share_tokenizer

SEQUENCE = 2048
END = 0
#: Ids passed on to Spark at once.
IDS_AT_ONCE = 1 << 19
#: Bytes that a task holds back of the file it writes.
ROW_GROUP = 16 << 20
PLACE = ("_length", "_first", "_end", "_sequence", "offset")
PIECE = "piece int, start long, length long, ids_crc32 long, ids array<int>, _part int, _rank long"


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Kinds of sequences, as (lengths of the pieces, number of such sequences), that use up ``counts``."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(size + 1)
    plan = []
    while left.any():
        free, pieces, gap = left.copy(), [], size
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            pieces.append(int(fitting[-1]))
            free[pieces[-1]] -= 1
            gap -= pieces[-1]
        if gap:
            room = gap + pieces[-1]
            best = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            first = np.flatnonzero(free[:room])
            second = best[room - first]
            second = np.where((second == first) & (free[first] < 2), best[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if both.size and both.max() > pieces[-1]:
                k = int(both.argmax())
                pieces[-1:] = [int(first[k]), int(second[k])]
        uses = Counter(pieces)
        times = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
        plan.append((pieces, times))
    return plan


def _places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first, offset) for the pieces of each length."""
    rows, sequence = [], 0
    ranks: Counter[int] = Counter()
    for pieces, times in plan_sequences(counts, size):
        offset = 0
        for length in pieces:
            rows.append((length, ranks[length], ranks[length] + times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return rows


def _cutter(definition, size: int, end: int):
    """Encodes texts and cuts them into pieces, those of one length numbered within their task."""

    def table(keys: pa.Array, texts: list[int], rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        piece, start, length, crc, part, rank = (np.array(c, np.int64) for c in zip(*rows, strict=True))
        values = pa.array(np.concatenate(ids).view("<i4"))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), values)
        columns = [keys.take(pa.array(texts)), piece.astype(np.int32), start, length, crc, lists, part.astype(np.int32), rank]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "_part", "_rank"]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            texts, rows, pieces, held = [], [], [], 0
            for text, found in enumerate(encoder(definition)(batch["text"])):
                ids = np.append(found, np.uint32(end)).astype("<u4", copy=False)
                for k, start in enumerate(range(0, len(ids), size)):
                    one = ids[start : start + size]
                    texts.append(text)
                    rows.append((k, start, len(one), zlib.crc32(one), part, seen[len(one)]))
                    pieces.append(one)
                    seen[len(one)] += 1
                    held += len(one)
                    if held >= IDS_AT_ONCE:
                        yield table(batch["doc_id"], texts, rows, pieces)
                        texts, rows, pieces, held = [], [], [], 0
            if rows:
                yield table(batch["doc_id"], texts, rows, pieces)
            give_back_memory()

    return cut


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE, end: int = END
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, ``ids``.

    A document's ids are followed by ``end``.  Only documents longer than
    ``size`` are cut.  Null or empty texts are pieces of the end id alone.  Any
    documents of equal length are interchangeable, so ties and repeated rows
    need no rule.  An empty table gives no sequences.  Texts are encoded once;
    their pieces are kept in the session's shared folder.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    path = shared_folder(spark, "packing")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = StructType([rows.schema["doc_id"], *StructType.fromDDL(PIECE)])
    cut = rows.mapInArrow(_cutter(share_tokenizer(spark, tokenizer), size, end), columns)
    cut.write.option("parquet.block.size", ROW_GROUP).parquet(f"{path}/pieces")
    pieces = spark.read.schema(columns).parquet(f"{path}/pieces")
    # Ranks count on from task to task.  Written, this small table has a size that the planner knows.
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    # Rows from a list would start further Python workers on the executors; those from an Arrow table need none.
    columns = np.array(_places(total, size), np.int64).reshape(-1, len(PLACE)).T
    places = spark.createDataFrame(pa.table({c: pa.array(v) for c, v in zip(PLACE, columns, strict=True)}))
    ranked = pieces.join(counts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_rank"))
    inside = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(F.broadcast(places), inside).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        "offset",
        "ids",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, all its ``ids``, and its ``pieces`` in order without theirs."""
    place = ["offset", "doc_id", "piece", "start", "length"]
    own = F.sort_array(F.collect_list(F.struct(*place, "ids")))
    return packed.groupBy("sequence_id").agg(own.alias("p")).select(
        "sequence_id",
        F.flatten("p.ids").alias("ids"),
        F.transform("p", lambda x: F.struct(*(x[c].alias(c) for c in place))).alias("pieces"),
    )

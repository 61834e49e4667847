"""Groups of texts whose sets of word shingles have a Jaccard similarity above a bound.

Similar sets of similar size differ in few members.  So the domain of shingles
is cut into pairs of parts, more parts than members may differ, and one part at
least has the same content in both sets (PartEnum signatures with subsets of
one part out of two).  A set has a signature for each of its fullest parts, as
many as are needed to be sure of one in common.  Texts that share a signature
are compared by their whole sets, first with one of them, then with those that
are not yet known to belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import limit_batches, tidy, tidy_batches
from tarmac.llm.components import connected_components
from tarmac.llm.text import mix, shingle_sets, slices

WORDS = 5
#: Least similarity of linked texts in percent.
SIMILARITY = 80
#: A size band ends where sets are so much larger than at its start.
BAND = 1.6
#: Signatures that are compared in one task, on average.
BUCKET = 1_000_000
#: Bits of the table that tells which texts have to be read again.
FILTER_BITS = 1 << 26
TWO_32 = np.uint64(32)
#: Columns of 64 bits in which each member of a set flips one bit.
SKETCH = [f"bits_{k}" for k in range(16)]


def _edges(largest: int = 1 << 40) -> np.ndarray:
    """Smallest size of each band."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(int(edges[-1] * BAND) + 1)
    return np.array(edges)


BANDS = _edges()


def _part_keys(members: np.ndarray, band: int, partner: int, similarity: int) -> np.ndarray:
    """Signatures of a set against sets of ``band`` with up to ``partner`` members."""

    def differ(total: int) -> int:
        return total * (100 - similarity) // (100 + similarity)

    parts = differ(2 * (int(BANDS[band + 1]) - 1)) + 1
    needed = differ(len(members) + partner) + 1
    part = (members >> TWO_32) * np.uint64(parts) >> TWO_32
    counts = np.bincount(part.astype(np.int64), minlength=parts)
    sums = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(mix(members), out=sums[1:])
    ends = np.cumsum(counts)
    content = sums[ends] - sums[ends - counts]
    keys = mix(content + np.arange(parts, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band))
    if needed < parts:
        order = (np.uint64(255) - np.minimum(counts, 255).astype(np.uint64)) << np.uint64(56) | keys >> np.uint64(8)
        keys = keys[np.argpartition(order, needed)[:needed]]
    return keys


def signatures(members: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Signatures of a sorted set; any two sets that are similar enough have one in common."""
    if not len(members):
        return members
    band = int(np.searchsorted(BANDS, len(members), "right")) - 1
    largest = len(members) * 100 // similarity
    keys = [_part_keys(members, band, min(largest, int(BANDS[band + 1]) - 1), similarity)]
    if largest >= BANDS[band + 1]:
        keys.append(_part_keys(members, band + 1, largest, similarity))
    return np.concatenate(keys)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit hash of each text's set."""
    for batch in batches:
        size, low, high = [], [], []
        for part in slices(batch["text"]):
            for members in shingle_sets(part, WORDS):
                size.append(len(members))
                low.append(int(mix(members).sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).view(np.int64)))
        columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (size, low, high))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "low", "high"])


def _sign(buckets: int, similarity: int):
    """Runs of (signature, document), dealt out to ``buckets`` by signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        held: list[np.ndarray] = []
        owners: list[tuple[int, int]] = []
        total = 0

        def runs() -> pa.RecordBatch:
            keys = np.concatenate(held)
            docs = np.repeat([d for d, _ in owners], [n for _, n in owners])
            held.clear()
            owners.clear()
            bucket = (keys >> TWO_32) * np.uint64(buckets) >> TWO_32
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            filled = np.flatnonzero(np.diff(cuts))
            bounds = pa.py_buffer((np.append(cuts[filled], len(keys)) * 8).astype(np.int32))
            columns = [pa.array(filled, pa.int32())]
            for values in (keys, docs):
                columns.append(pa.Array.from_buffers(pa.binary(), len(filled), [None, bounds, pa.py_buffer(values[order])]))
            return pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "docs"])

        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for part in slices(batch["text"]):
                for k, members in enumerate(shingle_sets(part, WORDS), part.first):
                    whole = (len(members), int(mix(members).sum(dtype=np.uint64)))
                    if not len(members) or whole in seen:
                        continue
                    seen.add(whole)
                    held.append(signatures(members, similarity))
                    owners.append((ids[k], len(held[-1])))
                    total += len(held[-1])
                if total > 1_000_000:
                    yield runs()
                    total = 0
            if len(seen) > 1_000_000:
                seen.clear()
        if held:
            yield runs()

    return sign


def _meet(table: pa.Table) -> pa.Table:
    """The documents of each signature that several have; equal groups once."""
    keys = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in table["keys"]])
    docs = np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in table["docs"]])
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(keys)])
    several = np.repeat(sizes > 1, sizes)
    docs, sizes = docs[several], sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(docs.view(np.uint64) + np.uint64(1)))]
    group = sums[starts + sizes] - sums[starts]
    _, first = np.unique(group, return_index=True)
    chosen = np.zeros(len(sizes), bool)
    chosen[first] = True
    rows = np.repeat(chosen, sizes)
    return pa.table({"group": np.repeat(group, sizes)[rows].view(np.int64), "doc": docs[rows]})


def _similar(similarity: int):
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right, strict=True):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            found.append(100 * common >= similarity * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    return similar


def _sketch(members: np.ndarray) -> np.ndarray:
    """1024 bits; two sets differ in at least as many members as their sketches in bits."""
    flips = np.bincount((members >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc``, ``members`` and ``SKETCH`` of the wanted documents, and perhaps of a few others.

    A bit table of fixed size tells which documents to compute, so that no text
    has to be moved.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    bits = (
        wanted.select(place.alias("at"))
        .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    )
    table = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for row in bits.toLocalIterator():
        table[(row["bucket"] - 1) * 4096 :][:4096] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["at"].to_numpy()
            chosen = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for part in slices(chosen["text"]):
                sets = shingle_sets(part, WORDS)
                columns = [chosen["doc"].slice(part.first, len(part)), pa.array([s.tobytes() for s in sets], pa.binary())]
                columns += [pa.array(c) for c in np.array([_sketch(s) for s in sets]).T]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "members", *SKETCH])

    at = (F.bitmap_bucket_number(place) - 1) * 32768 + F.bitmap_bit_position(place)
    rows = docs.select(F.col("doc_id").alias("doc"), "text").withColumn("at", at)
    return rows.mapInArrow(tidy_batches(compute), "doc long, members binary, " + ", ".join(f"{c} long" for c in SKETCH))


def _verify(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar enough."""
    left, right = (sets.select(F.col("doc").alias(c), F.col("members").alias(f"set_{c}")) for c in "ab")
    check = F.arrow_udf(_similar(similarity), "boolean")
    return pairs.join(left, "a").join(right, "b").where(check("set_a", "set_b")).select("a", "b").checkpoint()


def _still_apart(members: DataFrame, components: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """Pairs that share a signature, are not connected yet and may be similar by size and sketch.

    The largest component of each group is not compared with itself, and the
    join gives out only pairs that the sketches can't rule out.
    """
    placed = members.join(components.withColumnRenamed("id", "doc"), "doc", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc"))
    largest = (
        placed.groupBy("group", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("group")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1")
        .drop("parts")
    )
    unsettled = placed.join(largest, "group").join(sketches, "doc").checkpoint()
    x, y = unsettled.where("component <> largest").alias("x"), unsettled.alias("y")
    differing = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH), F.lit(0))
    sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    possible = (
        (F.col("x.group") == F.col("y.group"))
        & (F.col("x.component") != F.col("y.component"))
        & (100 * F.col("x.n_shingles") >= similarity * F.col("y.n_shingles"))
        & (100 * F.col("y.n_shingles") >= similarity * F.col("x.n_shingles"))
        & ((100 + similarity) * differing <= (100 - similarity) * sizes)
    )
    pair = [F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")]
    return x.join(y, possible).select(*pair).distinct()


def link_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked where their sets of ``WORDS``-word shingles (A-Z
    folded) are at least ``similarity`` percent similar; ``component_id`` is the
    smallest id reachable by links.  A text with fewer words is one shingle.
    Null texts and those without words have none and are linked with nothing,
    as are rows without an id.  Rows that share an id count as one document.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = docs.mapInArrow(tidy_batches(_describe), "doc_id long, n_shingles long, low long, high long").checkpoint()
    named = docs.where(F.col("doc_id").isNotNull())
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first"))
    sets = sets.join(equal, ["n_shingles", "low", "high"], "left").withColumn("first", F.coalesce("first", "doc_id"))
    sets = sets.select("doc_id", "n_shingles", "first").checkpoint()

    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("n")).first()["n"]
    buckets = int(total * 0.4 // BUCKET) + 8
    groups = (
        named.mapInArrow(tidy_batches(_sign(buckets, similarity)), "bucket int, keys binary, docs binary")
        .groupBy("bucket")
        .applyInArrow(lambda signed: tidy(_meet, signed), "group long, doc long")
    )
    firsts = sets.select(F.col("doc_id").alias("doc"), "first", "n_shingles")
    members = groups.join(firsts, "doc").select("group", F.col("first").alias("doc"), "n_shingles").distinct()
    members = members.checkpoint()
    hubs = members.groupBy("group").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).where("a < last")
    pairs = members.join(hubs, "group").where("doc > a").select("a", F.col("doc").alias("b")).distinct().checkpoint()
    contents = _sets_of(named, pairs.select(F.explode(F.array("a", "b")).alias("doc"))).checkpoint()
    links = _verify(pairs, contents, similarity)
    components = connected_components(links)

    more = _still_apart(members, components, contents.select("doc", *SKETCH), similarity)
    more = more.join(pairs, ["a", "b"], "left_anti")
    late = _verify(more, contents, similarity)
    if not late.isEmpty():
        components = connected_components(links.union(late))
    components = components.withColumnRenamed("id", "first")
    return sets.join(components, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def keep_first_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates."""
    dropped = link_documents(docs, doc_id, text).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs[doc_id] == dropped["_dropped"], "left_anti")

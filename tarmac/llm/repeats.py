"""Remove passages that an earlier document has, by merging sorted suffixes.

A passage counts from 50 bytes on.  Every string of that length holds an
anchor, a place chosen by its content alone, so equal strings have equal
anchors.  Anchors whose first bytes occur in one document only are passed
over.  At the others the suffixes are sorted within runs and exchanged front
coded: each without the prefix that it shares with the one before.  A loser
tree merges the runs and compares only bytes behind the prefixes known to be
shared.  In the merged order, common prefixes and the bytes before each anchor
tell which strings an earlier document has.

Rows travel in packed runs, one for each pair of tasks, as shared anchors and
suffixes are small and many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tarmac.llm.batches import limit_batches, tidy, tidy_batches
from tarmac.llm.text import mix, slices, span_hashes

LENGTH = 50
#: Bytes whose hash picks the anchor, and how many places of a string compete for it.
GRAM = 16
PLACES = LENGTH - GRAM + 1
BEFORE = PLACES - 1
#: Bytes of text, and thereby of what is gathered from it, that one task holds.
PART_BYTES = 4 << 20


def _spread(values: np.ndarray, best: np.ufunc, width: int) -> np.ndarray:
    """The best of ``width`` values from each place on; fewer at the end."""
    done, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        best(done[:-step], done[step:].copy(), out=done[:-step]) if step < len(done) else None
        reach += step
    return done


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places chosen by content, so that each string of ``LENGTH`` bytes in a document has one, and their hashes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(data, starts, starts + GRAM)
    least = _spread(hashes, np.minimum, PLACES)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(starts)]
    least[starts + LENGTH > ends] = 0
    most = _spread(least[::-1], np.maximum, PLACES)[::-1]
    chosen = np.flatnonzero((most == hashes) & (hashes > 0))
    return chosen, hashes[chosen]


def _planes(values: np.ndarray) -> bytes:
    """Bytes of all values by significance, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: pa.Scalar, kind: type) -> np.ndarray:
    raw = np.frombuffer(planes.as_buffer(), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _deal(to: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows for each part."""
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(parts + 1))
    columns = tuple(c[order] for c in columns)
    for part in range(parts):
        if cuts[part] < cuts[part + 1]:
            yield part, [c[cuts[part] : cuts[part + 1]] for c in columns]


def _home(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each document."""
    return (mix(docs.astype(np.int64).view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _find_anchors(parts: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def runs() -> pa.RecordBatch:
            keys, docs, places = (np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
            # Anchors have the least hashes of all places, so the hash itself would crowd the first parts.
            to = (mix(keys) % np.uint64(parts)).astype(np.int64)
            rows = [
                (part, _planes(k), _planes(d), _planes(p))
                for part, (k, d, p) in _deal(to, parts, keys, docs, places)
            ]
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=["part", "keys", "docs", "places"])

        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            for text in slices(batch["text"]):
                at, keys = anchors(text.data, text.bounds)
                doc = np.searchsorted(text.bounds, at, "right") - 1
                # Three bytes less of a hash cost nothing but a rare needless suffix.
                held.append((keys >> np.uint64(24) << np.uint64(24), ids[text.first + doc], (at - text.bounds[doc]).astype(np.uint32)))
                if sum(len(k) for k, *_ in held) > 1_000_000:
                    yield runs()
        if sum(len(k) for k, *_ in held):
            yield runs()

    return tidy_batches(find)


def _shared_anchors(parts: int):
    def shared(table: pa.Table) -> pa.Table:
        columns = (("keys", np.uint64), ("docs", np.int64), ("places", np.uint32))
        keys, docs, places = (np.concatenate([_values(v, kind) for v in table[c]]) for c, kind in columns)
        order = np.argsort(keys)
        keys, docs, places = keys[order], docs[order], places[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        several = np.repeat(several, np.diff(np.r_[starts, len(keys)]))
        docs, places = docs[several], places[several]
        rows = [(p, _planes(d), _planes(x)) for p, (d, x) in _deal(_home(docs, parts), parts, docs, places)]
        return _table(rows, ("part", pa.int32()), ("docs", pa.binary()), ("places", pa.binary()))

    return lambda table: tidy(shared, table)


def _table(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(list(c), kind) for c, (name, kind) in zip(columns, fields, strict=True)})


def _pack_rows(parts: int):
    """Whole rows as compressed Arrow messages, dealt out to the parts that hold their documents."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            home = _home(batch["doc_id"].to_numpy(zero_copy_only=False), parts)
            rows = []
            for part, (own,) in _deal(home, parts, np.arange(len(batch))):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.take(pa.array(own)))
                rows.append((part, sink.getvalue().to_pybytes()))
            yield from _table(rows, ("part", pa.int32()), ("rows", pa.binary())).to_batches()

    return tidy_batches(pack)


def _unpack_rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for message in table["rows"]:
        with pa.ipc.open_stream(message.as_buffer()) as reader:
            yield from reader


def _by_document(table: pa.Table, *columns: str) -> dict[int, tuple[np.ndarray, ...]]:
    """The values of packed columns for each document."""
    if not len(table):
        return {}
    docs = np.concatenate([_values(v, np.int64) for v in table["docs"]])
    values = [np.concatenate([_values(v, np.uint32) for v in table[c]]) for c in columns]
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    split = [np.split(v[order], starts[1:]) for v in values]
    return dict(zip(docs[starts].tolist(), zip(*split, strict=True), strict=True))


def _suffix_runs(parts: int):
    """Sorted, front-coded suffixes at the shared anchors of the documents of one part."""

    def build(rows: pa.Table, shared: pa.Table) -> pa.Table:
        wanted = _by_document(shared, "places")
        texts: list[np.ndarray] = []
        found: list[tuple[np.ndarray, ...]] = []
        steps, end = np.arange(LENGTH), 0
        for batch in _unpack_rows(rows):
            ids = batch["doc_id"].to_pylist()
            for text in slices(batch["text"]):
                for k in range(len(text)):
                    doc = ids[text.first + k]
                    if doc is None or doc not in wanted:
                        continue
                    # Zero bytes beyond both ends never make up a passage, as places out of range are left out later.
                    size = int(text.bounds[k + 1] - text.bounds[k])
                    data = np.zeros(size + BEFORE + LENGTH, np.uint8)
                    data[BEFORE:-LENGTH] = text.data[text.bounds[k] : text.bounds[k + 1]]
                    at = np.unique(wanted[doc][0]).astype(np.int64)
                    at = at[at + GRAM <= size]
                    found.append((at + BEFORE + end, np.full(len(at), doc), at.astype(np.uint32), np.full(len(at), size, np.uint32)))
                    texts.append(data)
                    end += len(data)
        if not found:
            return _table([], *RUN)
        data = np.concatenate(texts)
        texts.clear()
        starts, docs, places, sizes = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        first = sliding_window_view(data, GRAM)[starts].view(np.uint64)
        to = (mix(first[:, 0] ^ mix(first[:, 1])) % np.uint64(parts)).astype(np.int64)
        ahead, behind = sliding_window_view(data, LENGTH), sliding_window_view(data, BEFORE)
        packer = zstandard.ZstdCompressor(level=1)
        out = []
        # Strings are copied out of the text for one part at a time, as all together take many times its size.
        for part, (at, d, p, s) in _deal(to, parts, starts, docs, places, sizes):
            a, b = ahead[at], behind[at - BEFORE][:, ::-1]
            order = np.lexsort(_columns(a))
            a, b, d, p, s = a[order], b[order], d[order], p[order], s[order]
            same = np.zeros(len(a), np.uint8)
            same[1:] = np.cumprod(a[1:] == a[:-1], axis=1, dtype=np.uint8).sum(1)
            tails = a[steps >= same[:, None]].tobytes()
            out.append((part, packer.compress(same.tobytes()), packer.compress(tails), packer.compress(b.tobytes()), _planes(d), _planes(p), _planes(s)))
        return _table(out, *RUN)

    return lambda rows, shared: tidy(build, rows, shared)


RUN = tuple(
    (name, pa.int32() if name == "part" else pa.binary())
    for name in ("part", "same", "tails", "before", "docs", "places", "sizes")
)


def _columns(strings: np.ndarray) -> list[np.ndarray]:
    """Numbers that sort rows of ``LENGTH`` bytes bytewise, the first bytes last."""
    padded = np.zeros((len(strings), -(-LENGTH // 8) * 8), np.uint8)
    padded[:, :LENGTH] = strings
    return list(padded.view(">u8").astype(np.uint64).T[::-1])


def merge(runs: list[tuple[list[int], list[bytes]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of (bytes shared with the string before, rest of the string).

    Gives the run of each string in merged order, and how many bytes the string
    shares with the one before.  A loser tree keeps, for each
    string that lost, the prefix it shares with the winner.  The one with the
    longer prefix comes first without a look at its bytes; only strings with
    equal prefixes are compared, from the end of the prefix on.
    """
    count = 1
    while count < len(runs):
        count *= 2
    texts, shared, at = [b""] * count, [-1] * count, [0] * count  # a run that has ended loses by its prefix of -1
    for k, (_, rests) in enumerate(runs):
        if rests:
            texts[k], shared[k] = rests[0], 0

    def replay(best: int, other: int) -> tuple[int, int]:
        """Winner and loser of two strings with equal prefixes; the loser's becomes the one it shares with the winner."""
        known = shared[best]
        mine, theirs = texts[best][known:], texts[other][known:]
        if mine == theirs:
            shared[other] = LENGTH if mine or known == LENGTH else -1
            return best, other
        differing = int.from_bytes(mine, "big") ^ int.from_bytes(theirs, "big")
        winner, loser = (best, other) if mine < theirs else (other, best)
        shared[loser] = LENGTH - (differing.bit_length() + 7) // 8
        return winner, loser

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        x, y = winners[2 * node : 2 * node + 2]
        if shared[x] == shared[y]:
            winners[node], losers[node] = replay(x, y)
        else:
            winners[node], losers[node] = (x, y) if shared[x] > shared[y] else (y, x)
    best = winners[1] if count > 1 else 0
    order, prefix = [], []
    for _ in range(sum(len(rests) for _, rests in runs)):
        order.append(best)
        prefix.append(shared[best])
        at[best] += 1
        same, rests = runs[best]
        if at[best] < len(rests):
            known = same[at[best]]
            texts[best] = texts[best][:known] + rests[at[best]]
        else:
            known, texts[best] = -1, b""
        shared[best] = known
        node = (best + count) >> 1
        while node:
            other = losers[node]
            theirs = shared[other]
            if theirs > known:
                losers[node], best, known = best, other, theirs
            elif theirs == known:
                best, losers[node] = replay(best, other)
            node >>= 1
    return order, prefix


def _repeated(parts: int):
    """Spans of documents that an earlier document has, from the suffix runs of one part."""

    def find(table: pa.Table) -> pa.Table:
        unpacker = zstandard.ZstdDecompressor()
        runs, columns = [], []
        for k in range(len(table)):
            same = np.frombuffer(unpacker.decompress(table["same"][k].as_buffer()), np.uint8)
            tails = unpacker.decompress(table["tails"][k].as_buffer()) if same.min() < LENGTH else b""
            cuts = np.r_[0, np.cumsum(LENGTH - same.astype(np.int64))].tolist()
            runs.append((same.tolist(), [tails[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
            before = np.frombuffer(unpacker.decompress(table["before"][k].as_buffer()), np.uint8).reshape(-1, BEFORE)
            kinds = (("docs", np.int64), ("places", np.uint32), ("sizes", np.uint32))
            columns.append((before, *(_values(table[c][k], kind) for c, kind in kinds)))
        order, prefix = (np.array(x, np.int64) for x in merge(runs))
        row = np.empty(len(order), np.int64)
        row[np.argsort(order, kind="stable")] = np.arange(len(order))
        before, docs, places, sizes = (np.concatenate(c)[row] for c in zip(*columns, strict=True))
        places, sizes = places.astype(np.int64), sizes.astype(np.int64)
        covered = np.zeros((len(row), PLACES + 1), bool)
        left = np.zeros(len(row), np.uint64)
        for offset in range(PLACES):
            if offset:
                left = mix(left * np.uint64(257) + before[:, offset - 1] + np.uint64(1))
            fits = np.flatnonzero((places >= offset) & (places - offset + LENGTH <= sizes))
            if not len(fits):
                continue
            group = np.cumsum(prefix < LENGTH - offset)[fits].astype(np.uint64)
            key = group ^ left[fits]
            by_key = np.argsort(key)
            starts = np.flatnonzero(np.r_[True, np.diff(key[by_key].view(np.int64)) != 0])
            own = docs[fits][by_key]
            least = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.r_[starts, len(own)]))
            covered[fits[by_key[least < own]], offset] = True
        edge = np.diff(np.c_[np.zeros(len(row), bool), covered].astype(np.int8), axis=1)
        item, low = np.nonzero(edge == 1)
        _, high = np.nonzero(edge == -1)
        begins = (places[item] - high + 1).astype(np.uint32)
        ends = (places[item] - low + LENGTH).astype(np.uint32)
        docs = docs[item]
        rows = [
            (p, _planes(d), _planes(a), _planes(b))
            for p, (d, a, b) in _deal(_home(docs, parts), parts, docs, begins, ends)
        ]
        return _table(rows, ("part", pa.int32()), ("docs", pa.binary()), ("begins", pa.binary()), ("ends", pa.binary()))

    return lambda table: tidy(find, table)


def _cutter(result: StructType):
    """Cut rows into the Arrow types of ``result``; those that rows arrive in may differ in time zone and nulls."""
    schema = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in result])
    return lambda rows, spans: tidy(_cut, rows, spans, schema)


def _cut(rows: pa.Table, spans: pa.Table, schema: pa.Schema) -> pa.Table:
    """Rows with repeated spans taken out of their text, and what was taken."""
    repeated = _by_document(spans, "begins", "ends")
    done = []
    for batch in _unpack_rows(rows):
        ids = batch["doc_id"].to_pylist()
        texts, facts = [], []
        for text in slices(batch["text"]):
            step = np.zeros(len(text.data) + 1, np.int32)
            for k, begin in enumerate(text.bounds[:-1].tolist()):
                if (own := repeated.get(ids[text.first + k])) is not None:
                    np.add.at(step, own[0] + begin, 1)
                    np.add.at(step, own[1] + begin, -1)
            gone = np.cumsum(step[:-1]) > 0
            entered = gone.copy()
            entered[1:] &= ~gone[:-1]
            edges = text.bounds[:-1][np.diff(text.bounds) > 0]
            entered[edges] = gone[edges]
            removed, runs = (np.diff(np.append(0, np.cumsum(x))[text.bounds]) for x in (gone, entered))
            kept = memoryview(text.data[~gone])
            cuts = np.append(0, np.cumsum(np.diff(text.bounds) - removed)).tolist()
            digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            facts.append((np.diff(text.bounds), removed, runs, digests))
            texts.append(_whole_characters(text.data, gone, text.bounds))
        columns = {name: batch[name] for name in batch.schema.names}
        columns["text"] = pa.chunked_array(texts, pa.large_string()).cast(pa.string())
        for name, values in zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), zip(*facts, strict=True), strict=True):
            columns[f"_{name}"] = pa.array(np.concatenate(values))
        done.append(pa.table([columns[f.name].cast(f.type) for f in schema], schema=schema))
    return pa.concat_tables(done)


def _whole_characters(data: np.ndarray, gone: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts without any character of which a byte is gone."""
    if gone.any():
        first = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))
    ends = np.append(0, np.cumsum(~gone))[bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends), pa.py_buffer(data[~gone]))


def _packed(*names: str) -> str:
    """Schema of packed columns for each part."""
    return "part int, " + ", ".join(f"{n} binary" for n in names)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages that a document of a smaller id has.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in
    such a document as given.  Adds ``_n_bytes``, ``_n_removed``, ``_n_spans``
    (removed runs) and ``_kept_sha256`` of the bytes that stay; ``text`` has
    those bytes without parts of characters at the cuts.  Null texts count as
    empty.  Rows without an id count as those of id 0.  All other columns pass
    through, but for those of the added names, which are replaced.
    """
    limit_batches(docs.sparkSession)
    others = [c for c in docs.columns if c not in (doc_id, text)]
    plain = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.struct(F.col(doc_id).alias("id"), *(F.col(c).alias(f"c{k}") for k, c in enumerate(others))).alias("rest"),
    )
    size = plain.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    parts = int(size // PART_BYTES) + 8
    rows = plain.mapInArrow(_pack_rows(parts), _packed("rows"))
    shared = (
        plain.select("doc_id", "text")
        .mapInArrow(_find_anchors(parts), _packed("keys", "docs", "places"))
        .groupBy("part")
        .applyInArrow(_shared_anchors(parts), _packed("docs", "places"))
    )
    runs = rows.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(_suffix_runs(parts), _packed(*(n for n, _ in RUN[1:])))
    spans = runs.groupBy("part").applyInArrow(_repeated(parts), _packed("docs", "begins", "ends"))
    facts = ["_n_bytes long", "_n_removed long", "_n_spans long", "_kept_sha256 string"]
    kinds = ", ".join(["doc_id long", "text string", *facts])
    result = StructType(StructType.fromDDL(kinds).fields).add("rest", _nullable(plain.schema["rest"].dataType))
    cut = rows.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(_cutter(result), result)
    back = {c: F.col(f"rest.c{k}") for k, c in enumerate(others)} | {doc_id: F.col("rest.id"), text: F.col("text")}
    added = [c.split()[0] for c in facts]
    return cut.select(*(back[c].alias(c) for c in docs.columns if c not in added), *added)


def _nullable(kind: DataType) -> DataType:
    """The type with nulls allowed at every depth."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _nullable(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_nullable(kind.elementType))
    if isinstance(kind, MapType):
        return MapType(kind.keyType, _nullable(kind.valueType))
    return kind

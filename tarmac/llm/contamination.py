"""Find and remove passages of benchmark items in training texts.

The words of a block of items go into one suffix automaton, which each Python
worker builds for itself.  The words of each text are streamed through it, which
gives at every word the length of the longest match that ends there; a match of
a whole window marks its words.  Each further block of items is one more pass
over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import limit_batches, tidy
from tarmac.llm.text import NOT_ALPHANUMERIC, slices, span_hashes, split_words

WINDOW = 10
#: Bytes of item texts in one automaton; more items are searched for in further passes.
BLOCK_BYTES = 1_000_000
FOUND = "struct<n_words:long,spans:array<int>,items:array<string>>"


class Automaton:
    """Suffix automaton over the words of several items, none matched across its end.

    ``next``, ``link`` and ``length`` are the transitions, suffix links and
    longest lengths of its states.  ``windows`` has the items of each state
    that a run of ``window`` words leads to; ``whole`` has, for each state, the
    items shorter than that which end there, as (length, item).
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW) -> None:
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items if len(words)]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(w), window) for _, w in coded), default=window)
        self.windows: dict[int, set[str | None]] = {}
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in coded:
            state = 0
            for k, word in enumerate(words):
                state = self._clip(self.next[state][word], min(k + 1, window))
                if k + 1 >= window:
                    self.windows.setdefault(state, set()).add(name)
            if len(words) < window:
                self.whole.setdefault(state, []).append((len(words), name))
        self.ends = bool(self.whole)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        twin = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clip(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what leads to ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def search(self, words: list[int], hit: np.ndarray, items: set[str | None]) -> None:
        """Mark in ``hit`` the words inside windows and add the items that have them."""
        state = matched = 0
        following, link, length, window = self.next, self.link, self.length, self.window
        for k, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched > window:
                state, matched = self._clip(state, window), window
            if matched == window:
                hit[k + 1 - window : k + 1] = True
                items |= self.windows[state]
            if self.ends:
                up = state
                while up > 0:
                    for size, name in self.whole.get(up, ()):
                        if size <= matched:
                            hit[k + 1 - size : k + 1] = True
                            items.add(name)
                    up = link[up]


_built: dict[str, Automaton] = {}


def _automaton(key: str, items: list[tuple[str | None, bytes]], window: int) -> Automaton:
    """The automaton over ``items``; a worker keeps the last one for its next batches and tasks."""
    if key not in _built:
        _built.clear()
        _built[key] = Automaton([(name, np.frombuffer(words, np.uint64)) for name, words in items], window)
    return _built[key]


def _searcher(items_of_block: list[tuple[str | None, bytes]], window: int) -> Callable[[Column, Column], Column]:
    key = uuid4().hex

    def search(text: pa.Array, before: pa.Array) -> pa.Array:
        automaton = _automaton(key, items_of_block, window)
        counts, spans, items = [], [], []
        for part in slices(text):
            words = split_words(part, NOT_ALPHANUMERIC)
            hashes = span_hashes(part.data, words.starts, words.ends, fold=True)
            codes = np.searchsorted(automaton.vocabulary, hashes)
            codes[codes == len(automaton.vocabulary)] = 0
            known = automaton.vocabulary[codes] == hashes if len(automaton.vocabulary) else np.zeros(len(codes), bool)
            hit = np.zeros(len(codes), bool)
            found: dict[int, set[str | None]] = {}
            edge = np.ones(len(codes) + 1, bool)
            edge[1:-1] = known[1:] != known[:-1]
            edge[words.first] = True
            edges = np.flatnonzero(edge)
            long = (np.diff(edges) >= automaton.shortest) & known[edges[:-1]] if len(codes) else np.zeros(0, bool)
            starts = edges[:-1][long]
            owner = np.searchsorted(words.first, starts, "right") - 1
            for a, b, doc in zip(starts.tolist(), edges[1:][long].tolist(), owner.tolist(), strict=True):
                automaton.search(codes[a:b].tolist(), hit[a:b], found.setdefault(doc, set()))
            counts.append(words.counts)
            for k in range(len(part)):
                own: list[int] = []
                if found.get(k):
                    lo, hi = int(words.first[k]), int(words.first[k + 1])
                    own = np.flatnonzero(np.diff(np.r_[False, hit[lo:hi], False])).tolist()
                spans.append(own)
                items.append([i for i in found.get(k, ()) if i is not None])
        for k, earlier in enumerate(before.to_pylist()):
            for old in earlier or ():
                spans[k] = _union(spans[k], old["spans"])
                items[k] = sorted({*items[k], *old["items"]})
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                pa.array(spans, pa.list_(pa.int32())),
                pa.array(items, pa.list_(pa.string())),
            ],
            names=["n_words", "spans", "items"],
        )

    return F.arrow_udf(lambda text, before: tidy(search, text, before), FOUND).asNondeterministic()


def _union(a: list[int], b: list[int]) -> list[int]:
    merged: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)]):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def _hash_words(texts: pa.Array) -> pa.Array:
    hashes = []
    for part in slices(texts):
        words = split_words(part, NOT_ALPHANUMERIC)
        own = span_hashes(part.data, words.starts, words.ends, fold=True)
        hashes += [own[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return pa.array(hashes, pa.binary())


def _blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Items as (id, hashes of their words), in blocks of about ``limit`` bytes of text."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    items = items.where(F.octet_length("text") > 0).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // limit + 1
    words = F.arrow_udf(_hash_words, "binary")("text")
    for block in range(count):
        # One block at a time passes through the driver, so its size does not follow the benchmark's.
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        yield [(name, bytes(hashes)) for name, hashes in own.select("item", words).collect()]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """``row``, a struct of all columns of ``docs``, and ``found``: ``n_words``, ``spans`` and ``items``.

    ``spans`` are the matched words (start, end, ...).  An item matches where
    ``window`` of its words follow each other in the text, or all of them if it
    has fewer.  Null texts have no words, and items without words match nothing.
    An item without an id marks words but is not listed; items that share an id
    count once.  ``docs`` are read once for each ``limit`` bytes of items.
    """
    limit_batches(docs.sparkSession)
    blocks = _blocks(benchmark, item_id, item_text, limit)
    search = _searcher(next(blocks), window)
    nothing = F.lit(None).cast(f"array<{FOUND}>")
    # A row travels as one value, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"))
    # Equal texts have equal matches, so further passes keep them by text and need no id.
    digest = F.sha2(F.col("row")[text], 256).alias("digest")
    passes = [
        rows.select(digest, _searcher(block, window)(F.col("row")[text], nothing).alias("found"))
        .where(F.size("found.spans") > 0)
        .groupBy("digest")
        .agg(F.first("found").alias("found"))
        .checkpoint()
        for block in blocks
    ]
    if not passes:
        return rows.select("row", search(F.col("row")[text], nothing).alias("found"))
    earlier = reduce(DataFrame.unionByName, passes).groupBy("digest").agg(F.collect_list("found").alias("earlier"))
    joined = rows.withColumn("digest", digest).join(earlier, "digest", "left")
    return joined.select("row", search(F.col("row")[text], F.col("earlier")).alias("found"))


def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for value, own in zip(text, spans.to_pylist(), strict=True):
        if not own:
            kept.append(value.as_py())
            continue
        part = next(slices(pa.array([value.as_py()], pa.string())))
        words = split_words(part, NOT_ALPHANUMERIC)
        keep = np.ones(len(part.data), bool)
        for start, end in zip(own[::2], own[1::2], strict=True):
            keep[words.starts[start] : words.ends[end - 1]] = False
        kept.append(part.data[keep].tobytes().decode())
    return pa.array(kept, pa.string())


def remove_items(found: DataFrame, text: str = "text", coverage: float = 0.5) -> DataFrame:
    """The documents of ``find_items`` without matched passages.

    A text of which more than ``coverage`` is matched goes as a whole.  Null
    texts have nothing to match and stay, as do all other columns, whatever
    their names.
    """
    cut = F.arrow_udf(_without, "string").asNondeterministic()
    hit = F.aggregate(
        F.sequence(F.lit(0), F.size("found.spans") - 2, F.lit(2)),
        F.lit(0),
        lambda total, k: total + F.get("found.spans", k + 1) - F.get("found.spans", k),
    )
    covered = F.when(F.size("found.spans") > 0, hit).otherwise(0)
    kept = found.where(covered <= coverage * F.coalesce("found.n_words", F.lit(0)))
    row = F.col("row")
    names = found.schema["row"].dataType.names
    return kept.select(*((cut(row[c], F.col("found.spans")) if c == text else row[c]).alias(c) for c in names))

"""Token ids of whole texts, with each distinct word encoded about once per worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tarmac.llm.batches import give_back_memory
from tarmac.llm.text import SLICE_BYTES, Slice, byte_class, slices, span_hashes

#: Distinct pieces whose ids a worker keeps.  Frequent ones come early, so later ones are not kept.
KEPT_PIECES = 1_000_000
#: Seconds after which a worker without work for it drops its encoder.
IDLE = 15.0
#: Pieces encoded in one call; what the tokenizer returns takes far more memory than the ids.
AT_ONCE = 2000
#: Pieces joined to one text, which takes less time than one by one.
JOINED = 100
#: First bytes of the blanks that take three bytes; those of two begin with C2.
WIDE_BLANKS = byte_class(b"\xe1\xe2\xe3")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file for all executors, which need no copy of their own."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes texts to ids.

    The tokenizers in use never join a word with the blank after it, so a text
    may be cut before single blanks and each distinct piece encoded once.
    Blanks next to each other stay in one piece with the words around them.
    Strings of special tokens have no blanks, and become those tokens.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.after_blank = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.after_blank[[k for token, k in vocabulary.items() if token.startswith("Ġ")]] = True
        probe = self.tokenizer.encode(" a b", add_special_tokens=False).ids
        self.joins = self.after_blank[probe].tolist() == [True, True]
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for part in slices(column, 4 * SLICE_BYTES):
            starts = _piece_starts(part)
            ends = np.append(starts[1:], len(part.data))
            keys, first, which = np.unique(
                span_hashes(part.data, starts, ends), return_index=True, return_inverse=True
            )
            begins, counts, ids = self._look_up(part.data, keys, starts[first], ends[first])
            lengths = counts[which]
            total = np.append(0, np.cumsum(lengths))
            found = ids[np.arange(total[-1]) + np.repeat(begins[which] - total[:-1], lengths)]
            bounds = total[np.searchsorted(starts, part.bounds)]
            for k in range(len(part)):
                yield found[bounds[k] : bounds[k + 1]]

    def _look_up(
        self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each of the sorted ``keys`` begin, how many they are, and all ids."""
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        more, fresh = self._encode(data, starts[new], ends[new])
        begins, counts = np.zeros((2, len(keys)), np.int64)
        begins[~new], counts[~new] = self.begins[at[~new]], self.counts[at[~new]]
        begins[new], counts[new] = len(self.ids) + np.cumsum(more) - more, more
        ids = np.append(self.ids, fresh)
        if len(self.keys) + len(more) <= KEPT_PIECES:
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.begins = np.insert(self.begins, at[new], begins[new])
            self.counts = np.insert(self.counts, at[new], more)
            self.ids = ids
        return begins, counts, ids

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all.

        Where tokens show that a blank comes before them, pieces whose only
        blank is their first byte are encoded joined.  If as many ids begin with
        a blank as there are pieces, each of these begins a piece.
        """
        raw, blanks = data.tobytes(), np.append(0, np.cumsum(data == 32))
        single = (data[starts] == 32) & (blanks[ends] - blanks[starts] == 1) & self.joins
        single &= (data[ends - 1] > 32) & (data[ends - 2] != 0xC2) & ~WIDE_BLANKS[data[ends - 3]]
        order = np.argsort(~single, kind="stable")
        pieces = [raw[a:b].decode() for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        fresh, sizes, joined = array("I"), [], int(single.sum())
        for k in range(0, joined, AT_ONCE):
            groups = [pieces[j : min(j + JOINED, joined)] for j in range(k, min(k + AT_ONCE, joined), JOINED)]
            for group, ids in zip(groups, self._ids(["".join(g) for g in groups]), strict=True):
                begins = np.flatnonzero(self.after_blank[ids])
                if len(begins) == len(group) and begins[0] == 0:
                    sizes += np.diff(begins, append=len(ids)).tolist()
                    fresh.extend(ids)
                else:
                    self._add(group, fresh, sizes)
        for k in range(joined, len(pieces), AT_ONCE):
            self._add(pieces[k : k + AT_ONCE], fresh, sizes)
        ids = np.array(fresh, np.uint32)
        counts, begins = np.zeros((2, len(pieces)), np.int64)
        counts[order] = sizes
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return counts, ids[np.arange(len(ids)) + np.repeat(begins - np.cumsum(counts) + counts, counts)]

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        return (one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _add(self, pieces: list[str], fresh: array, sizes: list[int]) -> None:
        for ids in self._ids(pieces):
            fresh.extend(ids)
            sizes.append(len(ids))


def _piece_starts(part: Slice) -> np.ndarray:
    """Where each text begins, and each single blank between characters that are surely none."""
    data = part.data
    at = np.flatnonzero(data == 32)
    at = at[(at > 2) & (at < len(data) - 1)]
    wide, two = WIDE_BLANKS[data], data == 0xC2
    plain = (data[at - 1] > 32) & (data[at + 1] > 32)
    plain &= ~(two[at - 2] | wide[at - 3] | two[at + 1] | wide[at + 1])
    begins = np.zeros(len(data), bool)
    begins[at[plain]] = True
    begins[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
    return np.flatnonzero(begins)


_encoders: dict[int, Encoder] = {}
_expiry: list[Timer] = []


def _drop_encoders() -> None:
    _encoders.clear()
    give_back_memory()


def encoder(definition: Broadcast) -> Encoder:
    """This worker's encoder, which keeps its words from task to task until none has come for a while."""
    while _expiry:
        _expiry.pop().cancel()
    key = hash(definition.value)
    found = _encoders.get(key)
    if found is None:
        _encoders.clear()
        found = _encoders[key] = Encoder(definition.value)
    _expiry.append(Timer(IDLE, _drop_encoders))
    _expiry[-1].daemon = True
    _expiry[-1].start()
    return found

"""Score texts by a log-bilinear language model trained on the corpus itself.

Frequent words are classes of their own and all others share a few classes by
frequency.  The model predicts the class of a word from the word before it;
the word then follows from its share of the class.  All training texts count:
Spark gathers how often each class follows each other, and noise-contrastive
estimation fits the model to that table, which has a fixed size.

Every word that occurs ``LEAST`` times or more also has vectors of its own, so
what is learned about word order grows with the corpus.  Tasks go through all
training texts and learn, against sampled noise words, how much likelier a word
is after another than their classes say; their results are joined as
independent evidence.  To score a word exactly, words are grouped: the model
gives a group its share among all groups and a word its share of its group, so
probabilities add up to 1 at a cost that grows with the root of the vocabulary.

A plain unigram score is returned beside the model's for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import give_back_memory, limit_batches
from tarmac.llm.text import BLANKS, slices, span_hashes, split_words

#: Words with a class of their own, and words whose counts every worker holds.
OWN_CLASS, FREQUENT = 1000, 200_000
SHARED = 16
#: Occurrences from which a word has vectors of its own, and their width.
LEAST, WIDTH = 50, 32
#: Noise words for each pair, words drawn for them at once, and pairs learned at once.
NOISE, DRAWN, STEP = 20.0, 128, 4096
#: Parts in which the tasks' vectors are joined.
PARTS = 64
END, RARE = OWN_CLASS + SHARED, OWN_CLASS + SHARED + 1
CLASSES = RARE + 1


@dataclass
class Vocabulary:
    """Frequent words by hash, their counts and classes, and totals over all training tokens.

    ``tokens`` and ``distinct`` include the ends of texts.  ``rare_tokens`` and
    ``rare_distinct`` are those of the words that are not frequent.
    """

    hashes: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        rank = np.empty(len(self.counts), np.int64)
        rank[np.lexsort((self.hashes, -self.counts))] = np.arange(len(self.counts))
        spread = np.log(np.maximum(rank, 1) / OWN_CLASS) / np.log(FREQUENT / OWN_CLASS) * SHARED
        shared = OWN_CLASS + np.clip(spread, 0, SHARED - 1).astype(np.int64)
        self.classes = np.where(rank < OWN_CLASS, rank, shared)
        self.own = int((self.counts >= LEAST).sum())
        self.vectors = np.minimum(rank, self.own)
        total = np.bincount(self.classes, self.counts + 0.5, CLASSES)
        self.log_count = np.log10(self.counts + 0.5)
        self.log_share = self.log_count - np.log10(total[self.classes])
        self.rare_tokens = self.tokens - self.texts - int(self.counts.sum())
        self.rare_distinct = self.distinct - (self.texts > 0) - len(self.counts)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word, and whether it is a frequent one."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def word_vectors(self, at: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Row of each word among the vectors; words without their own share the last, which is zero."""
        return np.where(frequent, self.vectors[at], self.own) if len(self.hashes) else np.full(len(at), self.own)

    def word_classes(self, at: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        return np.where(frequent, self.classes[at], RARE) if len(self.hashes) else np.full(len(at), RARE)


def _hashed(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First document, word hashes and first word of each document, for each slice."""
    for part in slices(text):
        words = split_words(part, BLANKS)
        yield part.first, span_hashes(part.data, words.starts, words.ends, fold=True), words.first


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The values of all words with one for the end of each text after its last."""
    return np.insert(values, first[1:], end)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over the one column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

        def rows() -> pa.RecordBatch:
            words, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for _, hashes, _ in _hashed(batch[0]):
                held.append(np.unique(hashes, return_counts=True))
                if sum(len(w) for w, _ in held) > 2_000_000:
                    held[:] = [merged()]
                    if len(held[0][0]) > 1_000_000:
                        yield rows()
                        held.clear()
        if held:
            yield rows()

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    own = counts.where(F.col("n") >= LEAST).count()
    top = counts.orderBy(F.desc("n"), "word").limit(max(own, FREQUENT)).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    found = top["n"].to_numpy()[order]
    return Vocabulary(hashes[order], found, texts, total["n"] + texts, total["words"] + (texts > 0))


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other class; a text begins after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, hashes, first in _hashed(batch[0]):
                now = _with_ends(vocabulary.word_classes(*vocabulary.find(hashes)), first, END)
                pairs += np.bincount(np.r_[END, now[:-1]] * CLASSES + now, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES * CLASSES)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(CLASSES, CLASSES)


def train(
    pairs: np.ndarray,
    width: int = 48,
    noise: float = 100.0,
    steps: int = 300,
    rate: float = 0.01,
    smoothing: float = 100.0,
) -> np.ndarray:
    """log10 probability of each class (column) after each class (row).

    Noise-contrastive estimation with the expected counts of data and noise:
    each step sees all pairs at once.  Noise is drawn by overall frequency, and
    so are ``smoothing`` pairs that are added to those of each class, which keep
    rare classes from being learned by heart.
    """
    classes = len(pairs)
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * classes)
    context = pairs.sum(1, keepdims=True) + smoothing
    data = ((pairs + smoothing * share) / context).astype(np.float32)
    weight = (np.sqrt(context) / np.sqrt(context).sum()).astype(np.float32)
    drawn = (noise * share).astype(np.float32)
    random = np.random.default_rng(0)
    word = random.normal(0, 0.1, (classes, width)).astype(np.float32)
    turn = np.eye(width, dtype=np.float32)
    bias = np.log(share).astype(np.float32)
    values = [word, turn, bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        expected = word @ turn
        score = expected @ word.T + bias
        real = 1 / (1 + np.exp(np.clip(np.log(drawn) - score, -30, 30)))
        slope = weight * (data * (1 - real) - drawn * real)
        back = slope @ word
        slopes = [slope.T @ expected + back @ turn.T, word.T @ back, slope.sum(0)]
        for value, m, v, g in zip(values, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            size = rate * (1 - step / (steps + 1))
            value += size * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    score = (word @ turn) @ word.T + bias
    score -= score.max(1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


@dataclass
class WordVectors:
    """What words with vectors add to the class model.

    ``gain`` is the natural log of how much likelier a class is after another
    than overall; ``share`` and ``classes`` are those of the words, most frequent
    first.  The last row of ``before`` and ``after`` stands for all other words.

    ``order`` lists the words group by group, ``begins`` where each group begins
    there, ``group`` the group of each word and ``centre`` the mean of the
    ``after`` vectors of each group.
    """

    gain: np.ndarray
    share: np.ndarray
    classes: np.ndarray
    before: np.ndarray
    after: np.ndarray
    log_total: np.ndarray
    order: np.ndarray | None = None
    begins: np.ndarray | None = None
    group: np.ndarray | None = None
    centre: np.ndarray | None = None

    def score(self, last: np.ndarray, now: np.ndarray) -> np.ndarray:
        """log10 of the factor by which each word is likelier than its class says."""
        found = -self.log_total[last]
        words = len(self.share)
        both = np.flatnonzero((last < words) & (now < words))
        both = both[np.argsort(self.group[now[both]], kind="stable")] if len(both) else both
        groups = self.group[now[both]] if len(both) else both
        cuts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(both) else [0]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            members = self.order[slice(*self.begins[groups[start] : groups[start] + 2])]
            weight = self.share[members] / self.share[members].sum()
            for k in range(start, stop, STEP):
                at = both[k : min(k + STEP, stop)]
                x = self.before[last[at]]
                found[at] += x @ self.centre[groups[start]]
                if len(members) > 1:
                    total = np.exp((x @ self.after[members].T).clip(-30, 30)) @ weight.astype(np.float32)
                    found[at] += np.einsum("ij,ij->i", x, self.after[now[at]]).clip(-30, 30) - np.log(total)
        return found / np.log(10)


def start_vectors(vocabulary: Vocabulary, model: np.ndarray) -> WordVectors:
    """Vectors that change nothing yet."""
    v, rows = vocabulary, vocabulary.own + 1
    overall = np.bincount(v.classes, v.counts + 0.5, CLASSES) / max(v.tokens, 1)
    gain = (np.log(10) * model - np.log(np.maximum(overall, 1e-12))).astype(np.float32)
    order = np.argsort(v.vectors, kind="stable")[: v.own]
    after = np.random.default_rng(0).normal(0, 0.3, (rows, WIDTH)).astype(np.float32)
    after[-1] = 0
    share = (v.counts[order] + 0.5) / max(v.tokens, 1)
    return WordVectors(gain, share, v.classes[order], np.zeros_like(after), after, np.zeros(rows))


class _Learner:
    """Vectors as one task learns them, with the evidence for each row."""

    def __init__(self, start: WordVectors, seed: int) -> None:
        self.start, self.random = start, np.random.default_rng(seed)
        self.values = [start.before.copy(), start.after.copy()]
        self.evidence = [np.zeros(len(start.before), np.float32) for _ in self.values]
        self.chance = np.cumsum(start.share)

    def _move(self, side: int, rows: np.ndarray, slopes: np.ndarray, rate: float = 0.3) -> None:
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        begins = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        rows, slopes = rows[begins], np.add.reduceat(slopes[order], begins)
        self.evidence[side][rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        self.values[side][rows] += rate * slopes / np.sqrt(1 + self.evidence[side][rows])[:, None]

    def learn(self, last: np.ndarray, last_class: np.ndarray, now: np.ndarray) -> None:
        """One step over pairs whose first word has vectors; ``now`` may be a word without."""
        s, (before, after) = self.start, self.values
        drawn = np.searchsorted(self.chance, self.random.random(DRAWN) * self.chance[-1]).clip(0, len(s.share) - 1)
        x, noise = before[last], after[drawn]
        score = x @ noise.T + (s.gain[:, s.classes[drawn]] - np.float32(np.log(NOISE)))[last_class]
        np.exp(-score.clip(-30, 30), out=score)
        wrong = np.float32(-NOISE * self.chance[-1] / DRAWN) / (1 + score)
        known = np.flatnonzero(now < len(s.share))
        y = after[now[known]]
        score = np.einsum("ij,ij->i", x[known], y) + s.gain[last_class[known], s.classes[now[known]]] - np.log(NOISE)
        missed = (1 / (1 + np.exp(score.clip(-30, 30)))).astype(np.float32)[:, None]
        slopes = wrong @ noise
        slopes[known] += missed * y
        self._move(0, last, slopes)
        self._move(1, np.r_[now[known], drawn], np.r_[missed * x[known], wrong.T @ x])


def learn_vectors(texts: DataFrame, vocabulary: Vocabulary, model: np.ndarray) -> WordVectors:
    """Fit vectors to all pairs of neighbouring words in ``texts``.

    Each task starts from the same vectors.  A task's change of a row counts by
    its evidence, so changes of rare words add up and those of frequent ones are averaged.
    Changes travel as bytes, each row with its own scale.
    """
    start = start_vectors(vocabulary, model)
    if not vocabulary.own:
        return start
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))
    size = (vocabulary.own + 1) // PARTS + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        start, learner = start_vectors(vocabulary, model), None
        for batch in batches:
            for _, hashes, first in _hashed(batch[0]):
                learner = learner or _Learner(start, len(hashes))
                now = _with_ends(vocabulary.word_vectors(*vocabulary.find(hashes)), first, vocabulary.own)
                at = np.flatnonzero(now[:-1] < vocabulary.own)
                for k in range(0, len(at), STEP):
                    last = now[at[k : k + STEP]]
                    learner.learn(last, start.classes[last], now[at[k : k + STEP] + 1])
        if learner is None:
            return
        for side, (value, old) in enumerate(zip(learner.values, (start.before, start.after), strict=True)):
            rows = np.flatnonzero(learner.evidence[side])
            for part in range(PARTS):
                own = rows[rows % PARTS == part]
                change = value[own] - old[own]
                scale = np.abs(change).max(1, initial=1e-12) / 127
                small = np.rint(change / scale[:, None]).astype(np.int8)
                numbers = np.diff(own // PARTS, prepend=0).astype(np.int32)
                columns = [pa.array([side * PARTS + part], pa.int32())]
                columns += [pa.array([x.tobytes()], pa.binary()) for x in (numbers, learner.evidence[side][own], scale, small)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "rows", "sure", "scale", "change"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, *raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = np.cumsum(np.frombuffer(raw[0], np.int32))
                sure, scale = (np.frombuffer(x, np.float32) for x in raw[1:3])
                total = sums.setdefault(part, np.zeros((size, WIDTH + 1), np.float32))
                total[rows, 0] += sure
                total[rows, 1:] += np.frombuffer(raw[3], np.int8).reshape(-1, WIDTH) * (scale * (1 + sure))[:, None]
        for part, total in sums.items():
            change = total[:, 1:] / (1 + total[:, :1])
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([change.tobytes()], pa.binary())], names=["part", "change"])

    learned = texts.mapInArrow(learn, "part int, rows binary, sure binary, scale binary, change binary")
    for row in learned.repartition("part").mapInArrow(join, "part int, change binary").toLocalIterator():
        side, part = divmod(row["part"], PARTS)
        value = (start.before, start.after)[side][part::PARTS]
        value += np.frombuffer(row["change"], np.float32).reshape(-1, WIDTH)[: len(value)]
    start.before[-1] = start.after[-1] = 0
    normalise(start)
    return start


def group_words(vectors: WordVectors) -> None:
    """Group words of one class with similar vectors, at most about the root of their number in each."""
    v, limit = vectors, max(1, int(np.sqrt(len(vectors.share))))
    order = np.argsort(v.classes, kind="stable")
    waiting = np.split(order, np.flatnonzero(np.diff(v.classes[order])) + 1)
    groups = []
    while waiting:
        words = waiting.pop()
        if len(words) <= limit:
            groups.append(words)
            continue
        own = v.after[words] - v.after[words].mean(0)
        widest = np.linalg.eigh(own.T @ own)[1][:, -1]
        waiting += np.array_split(words[np.argsort(own @ widest, kind="stable")], 2)
    v.order = np.concatenate(groups)
    v.begins = np.r_[0, np.cumsum([len(g) for g in groups])]
    v.group = np.empty(len(v.order), np.int64)
    v.group[v.order] = np.repeat(np.arange(len(groups)), np.diff(v.begins))
    total = np.add.reduceat(v.share[v.order], v.begins[:-1])
    sums = np.add.reduceat(v.after[v.order] * v.share[v.order, None], v.begins[:-1])
    v.centre = (sums / total[:, None]).astype(np.float32)


def normalise(vectors: WordVectors) -> None:
    """Group the words, and set ``log_total`` so that the probabilities of all groups after each word add up to 1."""
    group_words(vectors)
    v, first = vectors, vectors.order[vectors.begins[:-1]]
    weight = np.add.reduceat(v.share[v.order], v.begins[:-1]).astype(np.float32)
    likely = np.exp(v.gain[:, v.classes[first]]) * weight
    for k in range(0, len(v.share), STEP):
        rows = slice(k, min(k + STEP, len(v.share)))
        more = np.expm1((v.before[rows] @ v.centre.T).clip(-30, 30))
        v.log_total[rows] = np.log(np.maximum(1 + np.einsum("ij,ij->i", likely[v.classes[rows]], more), 1e-6))


def _scorer(vocabulary: Vocabulary, model: np.ndarray, vectors: WordVectors):
    end_count = np.log10(vocabulary.texts + 0.5)

    def score(text: pa.Array) -> pa.Array:
        words, plain, learned, rare = [], [], [], [pa.array([], pa.list_(pa.int64()))]
        pairs, lengths = [np.zeros((2, 0), np.int32)], []
        for _, hashes, first in _hashed(text):
            at, frequent = vocabulary.find(hashes)
            now = _with_ends(vocabulary.word_classes(at, frequent), first, END)
            own = _with_ends(vocabulary.word_vectors(at, frequent), first, vocabulary.own)
            pairs.append(np.stack([np.r_[vocabulary.own, own[:-1]], own]).astype(np.int32))
            ends = first[1:] + np.arange(1, len(first))
            lengths.append(np.diff(ends, prepend=0))
            sums = np.r_[0, np.cumsum(model[np.r_[END, now[:-1]], now], dtype=float)][np.r_[0, ends]]
            known = np.zeros((2, len(hashes) + 1))
            if len(vocabulary.hashes):
                known[0, 1:] = np.cumsum(np.where(frequent, vocabulary.log_count[at], 0))
                known[1, 1:] = np.cumsum(np.where(frequent, vocabulary.log_share[at], 0))
            words.append(np.diff(first))
            plain.append(np.diff(known[0][first]) + end_count)
            learned.append(np.diff(sums) + np.diff(known[1][first]))
            offsets = np.r_[0, np.cumsum(~frequent)][first].astype(np.int32)
            rare.append(pa.ListArray.from_arrays(offsets, hashes[~frequent].view(np.int64)))
        steps = np.r_[0, np.cumsum(vectors.score(*np.concatenate(pairs, 1)))]
        learned = [np.concatenate([*learned, []]) + np.diff(steps[np.r_[0, np.cumsum(np.concatenate([*lengths, []]))].astype(int)])]
        columns = [pa.array(np.concatenate([*c, []]), k) for c, k in ((plain, pa.float64()), (learned, pa.float64()))]
        columns = [pa.array(np.concatenate([*words, []]).astype(np.int64)), *columns, pa.concat_arrays(rare)]
        give_back_memory()
        return pa.StructArray.from_arrays(columns, names=["words", "plain", "learned", "rare"])

    return score


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts after learning from those that are not ``held_out``.

    Gives ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    by smoothed unigram counts) and ``score`` (log10 by the model).  Words are
    compared with A-Z folded.  Null and empty texts are an end alone.  Without
    training texts every word is unknown.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = count_words(training).checkpoint()
    vocabulary = learn_vocabulary(counts, training.count())
    model = train(count_pairs(training, vocabulary))
    vectors = learn_vectors(training, vocabulary, model)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, vectors))
    kind = "struct<words:long,plain:double,learned:double,rare:array<long>>"
    scorer = F.arrow_udf(lambda texts: _scorer(*shared.value)(texts), kind).asNondeterministic()
    scored = (
        rows.select("doc_id", "held_out", scorer("text").alias("s"))
        .select("doc_id", "held_out", "s.*", F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.count("n").alias("n_seen"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare"),
        )
    )
    v = vocabulary
    all_log = float(np.log10(v.tokens + 0.5 * (v.distinct + 1)))
    rare_log = float(np.log10(v.rare_tokens + 0.5 * (v.rare_distinct + 1)))
    n_rare, n_seen, log_rare = (F.coalesce(c, F.lit(0)) for c in ("n_rare", "n_seen", "log_rare"))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("words") - n_rare + n_seen + F.lit(int(v.texts > 0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + log_rare - (F.col("words") + 1) * F.lit(all_log)).alias("base_score"),
        (F.col("learned") + log_rare - n_rare * F.lit(rare_log)).alias("score"),
    )

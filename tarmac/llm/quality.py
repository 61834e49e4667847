"""Quality rules judged per document and per host.

Each document is measured (length, symbols, repeated lines, repeated word
runs).  Hosts whose documents mostly break a rule are rejected as a whole: the
rate of failures of each host is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so a host with few documents is not
condemned by one of them.  A document that itself has too many symbols or
repeated lines is rejected on any host; how far it may go beyond the limit
depends on how rarely its host breaks that rule.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import limit_batches, tidy
from tarmac.llm.paths import shared_folder
from tarmac.llm.text import BLANKS, byte_class, runs, slices, span_hashes, split_words

SYMBOLS = byte_class(b"#*$%&|<>")
WINDOW = 8
#: Times the limit of symbols or repeated lines that no host lets pass.
MOST = 2.0
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
LINE_FEED = byte_class(b"\n")


def _measure(text: pa.Array) -> pa.Array:
    columns: list[list[np.ndarray]] = [[] for _ in MEASURES]
    for part in slices(text):
        docs = len(part)
        words = split_words(part, BLANKS)
        filled = np.zeros(len(part.data) + 1, np.int64)
        symbols = np.zeros(len(part.data) + 1, np.int64)
        np.cumsum(~BLANKS[part.data] & ((part.data & 0xC0) != 0x80), out=filled[1:])
        np.cumsum(SYMBOLS[part.data], out=symbols[1:])
        lines = split_words(part, LINE_FEED)
        has_word = filled[lines.ends] > filled[lines.starts]
        line_doc = lines.documents[has_word].astype(np.uint64)
        line_hash = span_hashes(part.data, lines.starts[has_word], lines.ends[has_word])
        order = np.lexsort((line_hash, line_doc))
        again = (line_hash[order][1:] == line_hash[order][:-1]) & (line_doc[order][1:] == line_doc[order][:-1])
        repeated = np.bincount(line_doc[order][1:][again].astype(np.int64), minlength=docs)
        found = [
            words.counts,
            np.diff(filled[part.bounds]),
            np.diff(symbols[part.bounds]),
            repeated,
            _words_in_repeats(part, words),
            np.bincount(line_doc.astype(np.int64), minlength=docs),
        ]
        for column, values in zip(columns, found, strict=True):
            column.append(np.asarray(values, np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in columns], names=list(MEASURES)
    )


def _words_in_repeats(part, words) -> np.ndarray:
    """Per document, the words that lie in a run of ``WINDOW`` words that it holds more than once."""
    found, at = runs(span_hashes(part.data, words.starts, words.ends), words, WINDOW)
    doc = words.documents[at] if len(at) else at
    order = np.lexsort((found, doc))
    same = (found[order][1:] == found[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    twice = np.zeros(len(found), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    size = len(words.starts) + 1
    step = np.bincount(at[twice], minlength=size) - np.bincount(at[twice] + WINDOW, minlength=size)
    covered = np.zeros(len(step), np.int64)
    np.cumsum(np.cumsum(step[:-1]) > 0, out=covered[1:])
    return np.diff(covered[words.first])


def measures(text: Column) -> Column:
    """Struct of ``MEASURES`` over the whole text; null counts as empty."""
    kind = "struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">"
    return F.arrow_udf(lambda texts: tidy(_measure, texts), kind).asNondeterministic()(text)


def base_failure(m: Column) -> Column:
    """Too short, or too much of the text in word runs that it repeats."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def excess(m: Column) -> dict[str, Column]:
    """What a document has of symbols and repeated lines, as a multiple of the limit; above 1 it breaks the rule."""
    found = {
        "symbols": F.try_divide(10 * m["n_symbols"], m["n_words"]),
        "lines": F.try_divide(10 * m["n_dup_lines"], 3 * m["n_lines"]),
    }
    return {k: F.coalesce(x, F.lit(0.0)) for k, x in found.items()}


def rules(m: Column) -> dict[str, Column]:
    """The rules that count against a host, true where a document breaks one."""
    return {"base": base_failure(m)} | {k: x > 1 for k, x in excess(m).items()}


def breaks_host_limits(m: Column) -> Column:
    """Whether a document exceeds what its host's row of ``judge_hosts`` allows; without a host, the plain limits."""
    found = [x > F.coalesce(F.col(f"allowed_{k}"), F.lit(1.0)) for k, x in excess(m).items()]
    return reduce(or_, found)


def judge_hosts(measured: DataFrame, host: str, m: str, limit: float = 0.8) -> DataFrame:
    """One row per host: ``host``, documents ``n``, ``worst_rate``, whether it is ``host_rejected``, and its limits.

    For each rule, the hosts' failure rates give a beta prior by their mean and
    variance (each host weighs the same); a host's rate is the mean of its
    posterior.  It is rejected where the largest of its rates exceeds ``limit``.
    Rows without a host form no host.

    ``allowed_symbols`` and ``allowed_lines`` say how many times the limit a
    document of the host may have: from 1, where all others break the rule, to
    2, where none does.  ``narrows`` tells hosts on which this rejects a document
    with no more than ``MOST`` times the limit.
    """
    names = list(rules(F.col(m)))
    within = {k: F.when(x <= MOST, x).otherwise(0.0) for k, x in excess(F.col(m)).items()}
    per_host = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(r.cast("long")).alias(k) for k, r in rules(F.col(m)).items()),
            *(F.max(x).alias(f"most_{k}") for k, x in within.items()),
        )
    )
    stats = per_host.agg(
        *(F.avg(F.col(k) / F.col("n")).alias(f"mean_{k}") for k in names),
        *(F.var_pop(F.col(k) / F.col("n")).alias(f"var_{k}") for k in names),
    ).first()
    rates = {}
    for k in names:
        mean, spread = stats[f"mean_{k}"] or 0.0, stats[f"var_{k}"] or 0.0
        mean = min(max(mean, 1e-3), 1 - 1e-3)
        weight = min(max(mean * (1 - mean) / max(spread, 1e-6) - 1, 2.0), 1e4)
        rates[k] = (F.col(k) + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    worst, allowed = F.greatest(*rates.values()), {k: MOST - rates[k] for k in within}
    return per_host.select(
        "host",
        "n",
        worst.alias("worst_rate"),
        (worst > limit).alias("host_rejected"),
        *(x.alias(f"allowed_{k}") for k, x in allowed.items()),
        reduce(or_, (F.col(f"most_{k}") > x for k, x in allowed.items())).alias("narrows"),
    )


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of each document: ``doc_id``, ``MEASURES``, ``base_failed``, ``kept``.

    Null or empty texts have no words and fail.  Documents without a host are
    judged by the plain limits alone.  An empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    measured = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), measures(F.col(text)).alias("m")
    ).checkpoint()
    hosts = judge_hosts(measured, "host", "m").drop("n")
    failed = base_failure(F.col("m"))
    return measured.join(hosts, "host", "left").select(
        "doc_id",
        *(F.col("m")[k].alias(k) for k in MEASURES),
        failed.alias("base_failed"),
        (~failed & ~breaks_host_limits(F.col("m")) & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
        F.coalesce("host_rejected", F.lit(False)).alias("host_rejected"),
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns, whatever their names.

    Null or empty texts fail, and documents without a host are judged by the plain limits.
    The texts are measured twice, once to judge the hosts and once to filter.
    The hosts that reject documents which pass elsewhere are written first, so
    that the planner knows how few they are.  Texts then only move where the list
    is too long to broadcast.
    """
    limit_batches(docs.sparkSession)
    measured = docs.select(F.col(host).alias("host"), measures(F.col(text)).alias("m"))
    strict = judge_hosts(measured, "host", "m").where("host_rejected or narrows").withColumnRenamed("host", "_host")
    path = shared_folder(docs.sparkSession, "hosts")
    strict.write.parquet(path)
    strict = docs.sparkSession.read.parquet(path)
    # A row travels as one value, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), measures(F.col(text)).alias("m"))
    own = F.when(F.col("host").isNull(), 1.0).otherwise(MOST)
    passed = rows.where(~base_failure(F.col("m")) & (F.greatest(*excess(F.col("m")).values()) <= own))
    rejects = (F.col("host") == F.col("_host")) & (F.col("host_rejected") | breaks_host_limits(F.col("m")))
    return passed.join(strict, rejects, "left_anti").select("row.*")

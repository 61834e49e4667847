"""Allow or block pages by their address.

Rules decide where one fits.  Other addresses get the verdict of a multinomial
naive Bayes model over the words of host and path, learned from the addresses
that rules decide.  Hosts run words together, so a unigram model of the words
on the pages splits them by the likeliest segmentation.  The counts of words
meet the names that contain them in a join, so no task holds the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The longest label that a host name may have; longer words are not looked for inside names.
LONGEST_WORD = 63
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host and start of the path, like ``net/es/``) that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def count_words(pages: DataFrame, html: str = "html") -> DataFrame:
    """``word`` and ``n`` over the visible text of all pages; words are runs of a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter[bytes]) -> pa.RecordBatch:
            words = pa.array([w.decode() for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch[0]:
                if value.is_valid:
                    counts.update(re.findall(rb"[a-z]+", re.sub(rb"<[^>]*>", b" ", value.as_buffer()).lower()))
                if len(counts) > 500_000:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return pages.select(html).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def split_letters(letters: str, counts: dict[str, int], total: int) -> list[str]:
    """``letters`` as the words whose product of frequencies is largest.

    ``counts`` has the words inside ``letters`` that occur among ``total`` words.
    An unknown word counts as rarer by a factor of ten for each of its letters.
    """
    cost = {word: math.log((total + 1) / n) for word, n in counts.items()}
    unknown = [math.log(total + 1) + k * math.log(10) for k in range(LONGEST_WORD + 1)]
    best, back = [0.0], [0]
    for end in range(1, len(letters) + 1):
        options = [
            (best[start] + cost.get(letters[start:end], unknown[end - start]), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        ]
        least, start = min(options)
        best.append(least)
        back.append(start)
    words, end = [], len(letters)
    while end:
        words.append(letters[back[end] : end])
        end = back[end]
    return words[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` for distinct runs of letters a-z, by all ``counts`` of ``word`` and ``n``."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    size = F.length("name")
    inside = F.transform(
        F.sequence(F.lit(1), size),
        lambda at: F.transform(
            F.sequence(F.lit(1), F.least(size - at + 1, F.lit(LONGEST_WORD))),
            lambda length: F.substring(F.col("name"), at, length),
        ),
    )
    known = (
        names.select("name", F.explode(F.array_distinct(F.flatten(inside))).alias("word"))
        .join(counts, "word")
        .groupBy("name")
        .agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts"))
    )

    def split(name: pa.Array, known: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(name.to_pylist(), known.to_pylist(), counts.to_pylist(), strict=True)
        return pa.array(
            [split_letters(n, dict(zip(k or (), c or (), strict=True)), total) for n, k, c in rows], pa.list_(pa.string())
        )

    words = F.arrow_udf(split, "array<string>")("name", "known", "counts")
    return names.join(known, "name", "left").select("name", words.alias("words"))


def split_addresses(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    """``addresses`` with a row for each ``token`` of ``host`` and ``path``; those without letters or digits have none."""

    def runs(part: str) -> Column:
        found = F.regexp_extract_all(F.lower(part), F.lit(r"(?U)[a-z]+|[^\W_a-z]+"), F.lit(0))
        return F.transform(found, lambda run: F.struct(F.lit(part).alias("part"), run.alias("name")))

    each = addresses.select("*", F.inline(F.concat(runs("host"), runs("path"))))
    names = each.where(F.col("name").rlike("^[a-z]")).select("name").distinct()
    words = F.explode(F.coalesce("words", F.array("name")))
    split = each.join(segment_names(names, counts), "name", "left").select(*addresses.columns, "part", words.alias("word"))
    return split.select(*addresses.columns, F.concat_ws(" ", "part", "word").alias("token"))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (log odds of block, null under a rule).

    ``rules`` maps each rule to ``allow`` or ``block``.  The model learns from
    distinct addresses, so that repeated ones don't outweigh others.  Without
    rules that decide any address, and for a log odds of 0 or less, the verdict
    is ``allow``.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    verdicts = F.lit(None).cast("string")
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    for name, verdict in rules.items():
        verdicts = F.when(F.col("rule") == name, verdict).otherwise(verdicts)
    addresses = parts.select("host", "path").distinct().withColumn("rule", rule).withColumn("given", verdicts)
    addresses = addresses.select("host", "path", "given").checkpoint()
    each = split_addresses(addresses, count_words(pages, html).checkpoint()).checkpoint()
    blocked = F.col("given") == "block"
    counts = (
        each.where(F.col("given").isNotNull())
        .groupBy("token")
        .agg(F.sum(blocked.cast("long")).alias("block"), F.sum((~blocked).cast("long")).alias("allow"))
        .checkpoint()
    )
    total = counts.agg(
        F.coalesce(F.sum("block"), F.lit(0)).alias("block"),
        F.coalesce(F.sum("allow"), F.lit(0)).alias("allow"),
        F.count("*").alias("words"),
    ).first()
    prior = addresses.agg(F.count_if(blocked).alias("block"), F.count_if(F.col("given") == "allow").alias("allow")).first()
    odds = counts.select(
        "token",
        (
            F.log((F.col("block") + 1) / (total["block"] + total["words"] + 1))
            - F.log((F.col("allow") + 1) / (total["allow"] + total["words"] + 1))
        ).alias("odds"),
    )
    start = math.log((prior["block"] + 1) / (prior["allow"] + 1))
    scores = (
        each.where(F.col("given").isNull())
        .join(odds, "token", "left")
        .groupBy("host", "path")
        .agg((F.coalesce(F.sum("odds"), F.lit(0.0)) + F.lit(start)).alias("score"))
    )
    judged = parts.withColumn("rule", rule).withColumn("given", verdicts).join(scores, ["host", "path"], "left")
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("given", learned).alias("verdict"), "score")

"""The corpus operators against plain versions, on small made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    contamination,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    token_files,
    urls,
    warc,
)
from tarmac.llm.components import connected_components
from tarmac.llm.tokens import Encoder, tokenizer_path

WORDS = "alpha Beta gamma delta é ñu zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau phi".split()
SCHEMA = "doc_id long, text string, source string, _rank int"


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, blanks in odd places, one long word."""
    rng = random.Random(5)
    made: dict[int, str | None] = {k: " ".join(rng.choices(WORDS, k=rng.randint(1, 150))) for k in range(40)}
    passage = " ".join(rng.choices(WORDS, k=20))
    for k in range(40, 60):
        made[k] = f"{made[k - 40]} {passage}\n{passage}" if k % 2 else made[k - 30]
    for k in range(60, 75):
        near = made[7].split(" ") * 3
        near[rng.randrange(len(near))] = f"new{k}"
        made[k] = " ".join(near)
    return made | {80: None, 81: "", 82: "  \n\t ", 83: "a" * 300, 84: "b" + "a" * 80, 85: "a  b \n c  ", 86: " x y ", 87: "é" * 60, 88: "a <|endoftext|> b<|startoftext|>c"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k % 7 else None, 1) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def _ids(texts, name: str, end: int) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    found = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    return {k: np.array([*ids, end], "<u4") for k, ids in found.items()}


def test_packing_places_every_piece_once(docs, none, texts):
    path = tokenizer_path("word_bpe_49k.json")
    expected, filled = _ids(texts, "word_bpe_49k.json", 0), {}
    rows = packing.pack_documents(docs, path, size=64).collect()
    for r in rows:
        ids = expected[r.doc_id][r.start : r.start + r.length]
        assert (len(ids), zlib.crc32(ids)) == (r.length, r.ids_crc32)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, expected.values()))
    for places in filled.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(none, path).isEmpty()


def test_sequences_hold_the_ids_of_their_documents(docs, none, texts):
    path, expected = tokenizer_path("word_bpe_49k.json"), _ids(texts, "word_bpe_49k.json", 0)
    found = {k: {} for k in texts}
    for r in packing.build_sequences(packing.pack_documents(docs.repartition(3), path, size=64)).collect():
        assert len(r.ids) == sum(p.length for p in r.pieces) <= 64
        for p in r.pieces:
            found[p.doc_id][p.start] = r.ids[p.offset : p.offset + p.length]
    assert {k: [i for _, ids in sorted(own.items()) for i in ids] for k, own in found.items()} == {
        k: ids.tolist() for k, ids in expected.items()
    }
    assert packing.build_sequences(packing.pack_documents(none, path)).isEmpty()


def test_smallest_piece_gives_way_to_two_that_fit_better():
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_token_files_round_trip(spark, docs, texts, scratch_dir):
    token_files.write_tokens(docs, scratch_dir + "/t", tokenizer_path("byte_bpe_50k.json"), end=2)
    expected, start = _ids(texts, "byte_bpe_50k.json", 2), 0
    found = {r.doc_id: r for r in token_files.read_tokens(spark, scratch_dir + "/t").collect()}
    for k in sorted(texts):
        assert (found[k].start, bytes(found[k].ids)) == (start, expected[k].tobytes())
        start += len(expected[k])
    assert [r.doc_id for r in token_files.read_tokens(spark, scratch_dir + "/t", [81]).collect()] == [81]


def test_near_duplicates_match_all_pairs(docs, none, texts):
    sets = {}
    for k, t in texts.items():
        w = _words(_fold(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    rows = near_duplicates.link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), group[k]) for k in texts}
    assert near_duplicates.link_documents(none).isEmpty()


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (1, 4, 9, 40, 333):
        for _ in range(30):
            members = rng.integers(0, 1 << 63, size + size // 4, dtype=np.uint64)
            a, b = np.sort(members[:size]), np.sort(members)
            assert set(near_duplicates.signatures(a).tolist()) & set(near_duplicates.signatures(b).tolist())


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {80: 80, 90: 80}


def test_repeated_passages_match_all_strings(docs, none, texts):
    first: dict[bytes, int] = {}
    raw = {k: (texts[k] or "").encode() for k in sorted(texts)}
    for k, b in raw.items():
        for i in range(len(b) - 49):
            first.setdefault(b[i : i + 50], k)
    for r in repeats.remove_repeats(docs).collect():
        b = raw[r.doc_id]
        gone = {j for i in range(len(b) - 49) if first[b[i : i + 50]] < r.doc_id for j in range(i, i + 50)}
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        assert (r._n_removed, r._kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert r._n_spans == sum(i - 1 not in gone for i in gone)
    assert repeats.remove_repeats(none).isEmpty()


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=50)) for _ in range(n)) for n in (9, 1, 30)]
    runs[0][0] = runs[2][0]
    runs[0].sort()
    coded = []
    for run in runs:
        same = [0] + [len(os.path.commonprefix([x, y])) for x, y in itertools.pairwise(run)]
        coded.append((same, [s[n:] for s, n in zip(run, same, strict=True)]))
    order, prefix = repeats.merge(coded)
    left = [iter(run) for run in runs]
    merged = [next(left[k]) for k in order]
    assert merged == sorted(itertools.chain(*runs))
    assert prefix[1:] == [len(os.path.commonprefix([x, y])) for x, y in itertools.pairwise(merged)]


def test_quality_measures(docs, none, texts):
    for r in quality.judge_documents(docs).collect():
        w = _words(texts[r.doc_id])
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.kept and r.base_failed)
    assert quality.judge_documents(none).isEmpty()


def test_a_host_that_mostly_fails_is_rejected(spark):
    good = " ".join(f"w{k}" for k in range(40))
    rows = [(k, good if k % 100 == 0 or k >= 300 else "short", "bad" if k < 300 else f"h{k % 5}", 1) for k in range(600)]
    found = quality.judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(300, 600))


def test_documents_count_for_themselves_weighed_by_their_host(spark):
    clean = " ".join(f"w{k}" for k in range(40))
    slight, junk = clean + " #" * 6, clean + " #" * 40  # made-up junk, 1.3 and 5 times the limit of symbols
    rows = [(k, clean, "tidy", 1) for k in range(200)] + [(k, clean if k % 4 == 0 else junk, "mixed", 1) for k in range(200, 400)]
    rows += [(k, clean, f"h{k % 10}", 1) for k in range(400, 500)]
    rows += [(k, t, h, 1) for k, (t, h) in enumerate(itertools.product((clean, slight, junk), ("tidy", "mixed", None)), 500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = {*range(200), *range(200, 400, 4), *range(400, 500), 500, 501, 502, 503}
    assert {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()} == expected
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == expected


@pytest.mark.parametrize("limit", [400, 100_000])
def test_benchmark_items_are_found_and_removed(spark, docs, none, texts, limit):
    rows = [(k, " ".join(texts[k].split(" ")[3:25])) for k in range(12)] + [(20, "alpha BETA"), (21, ""), (22, None)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for name, text in rows:
        w = re.findall(pattern, _fold(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(name))
    found = contamination.find_items(docs, items, limit=limit)
    for r in found.select("row.doc_id", F.col("found").alias("f")).collect():
        w, covered, names = re.findall(pattern, _fold(texts[r.doc_id])), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    covered |= set(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        assert sum(r.f.spans[1::2]) - sum(r.f.spans[::2]) == len(covered)
        assert (r.f.n_words, set(r.f["items"])) == (len(w), names)
    clean = contamination.remove_items(found)
    assert clean.columns == docs.columns
    assert contamination.remove_items(contamination.find_items(none, items)).isEmpty()


def test_scores_of_texts(docs, none, texts):
    held_out = F.col("doc_id") % 5 == 1
    tokens = {k: [*_words(_fold(t)), None] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if k % 5 != 1 for w in t)
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for r in language_model.score_texts(docs, held_out).collect():
        own = tokens[r.doc_id]
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - total for w in own))
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.score < 0
    assert language_model.score_texts(none, held_out).isEmpty()


def test_model_is_normalised_and_learns_what_follows():
    pairs = np.zeros((6, 6))
    pairs[np.arange(6), (np.arange(6) + 1) % 6] = 5000
    model = language_model.train(pairs, width=8)
    assert np.allclose((10.0**model).sum(1), 1, atol=1e-4)
    assert (model.argmax(1) == (np.arange(6) + 1) % 6).all()


def test_order_of_less_frequent_words_is_learned(spark):
    rng, order = random.Random(2), list(range(100))
    frequent = " ".join(f"f{k}" for k in range(language_model.OWN_CLASS))
    made = [frequent] * 80
    for _ in range(60):
        rng.shuffle(order)
        made.append(" ".join(f"a{k} b{k}" for k in order))
    made += [" ".join(f"a{k} b{(k + step) % 100}" for k in range(100)) for step in (0, 1)]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(made)], SCHEMA)
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") >= 140).where("held_out").collect()}
    assert found[140].base_score == pytest.approx(found[141].base_score)
    assert found[140].score > found[141].score + 10


def test_word_vectors_keep_probabilities_normalised(spark):
    rng = random.Random(4)
    rows = [(" ".join(x for k in rng.choices(range(60), k=200) for x in (f"a{k}", f"b{k}")),) for _ in range(40)]
    texts = spark.createDataFrame(rows, "text string")
    words = language_model.learn_vocabulary(language_model.count_words(texts), len(rows))
    model = language_model.train(language_model.count_pairs(texts, words))
    vectors = language_model.learn_vectors(texts, words, model)
    assert words.own == 120 and np.abs(vectors.before).max() > 0.1
    others = np.setdiff1d(np.arange(language_model.CLASSES), words.classes)
    for k in range(120):
        own, none = np.full(120, words.vectors[k]), np.array([words.own])
        log = words.log_share + model[words.classes[k], words.classes] + vectors.score(own, words.vectors)
        rest = 10.0 ** (model[words.classes[k], others] + vectors.score(own[:1], none))
        assert (10.0**log).sum() + rest.sum() == pytest.approx(1, abs=1e-3)


def test_words_that_share_a_class_keep_probabilities_normalised(spark):
    rng, n = random.Random(6), language_model.OWN_CLASS + 400
    rows = [(" ".join(f"w{(k * step) % n}" for k in rng.sample(range(n), n)),) for step in (1, 3, 9) for _ in range(20)]
    texts = spark.createDataFrame(rows, "text string")
    words = language_model.learn_vocabulary(language_model.count_words(texts), len(rows))
    model = language_model.train(language_model.count_pairs(texts, words), steps=20)
    vectors = language_model.learn_vectors(texts, words, model)
    assert words.own == n and np.diff(vectors.begins).max() > 10
    others = np.setdiff1d(np.arange(language_model.CLASSES), words.classes)
    for k in range(0, n, 100):
        own, none = np.full(n, words.vectors[k]), np.array([words.own])
        log = words.log_share + model[words.classes[k], words.classes] + vectors.score(own, words.vectors)
        rest = 10.0 ** (model[words.classes[k], others] + vectors.score(own[:1], none))
        assert (10.0**log).sum() + rest.sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_joined_pieces_have_the_ids_of_whole_texts(name):
    """Texts invented for the test, with blanks of all kinds, special strings and marks at any place."""
    from tokenizers import Tokenizer

    rng = random.Random(8)
    bits = [" ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\u0120", "\u0120a", "'s", "<|endoftext|>", "é", "\u0301"]
    bits += ["word", "Other", "12", "...", "漢", "🙂", *WORDS]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(3000)]
    with open(tokenizer_path(name), encoding="utf-8") as file:
        definition = file.read()
    own, whole = Encoder(definition), Tokenizer.from_str(definition)
    for text, ids in zip(texts, own(pa.array(texts)), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_shards_differ_by_one_row_and_few_rows_move(spark, docs):
    rows = spark.range(5000)
    found = sharding.assign_shards(rows, "id", 7).toPandas()
    assert found.groupby("shard").size().isin([714, 715]).all() and len(found) == 5000
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    more = sharding.assign_shards(rows, "id", 8).toPandas()
    moved = found.merge(more, on="id")
    assert (moved.shard_x != moved.shard_y).mean() < 0.4
    assert sharding.assign_shards(rows.where("false"), "id", 7).isEmpty()


def test_archives_round_trip(spark, scratch_dir):
    long = "é\r\n\r\nWARC/1.1\r\n" * 9000  # made up to look like the start of another record
    rows = [(5, "http://a/b c", long), (3, None, long), (7, "x", None), (8, "x", "ab"), (9, "x", "ab")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/w")
    found = {int(r.page_id): r for r in warc.read_archives(spark, scratch_dir + "/w").collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page].payload_digest == hashlib.sha256(payload).hexdigest()
        assert found[page].payload_bytes == len(payload)
    assert {k: r.refers_to for k, r in found.items()} == {5: "3", 3: None, 7: None, 8: None, 9: None}


def test_urls_follow_the_longest_rule_and_then_the_model(spark):
    names = [f"http://casino{k}.net/es/{k}" for k in range(20)] + [f"http://news{k}.com/{k}" for k in range(20)]
    rows = [*names, "HTTP://A.News1.COM/x?y#z", "http://casino3.org/es/1", "http://news3.org/1", "nothing", None]
    pages = spark.createDataFrame([(k, u, "<p>casino news</p>") for k, u in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r for r in urls.judge_urls(pages, {"com/": "allow", "net/es/": "block"}).collect()}
    assert (found[40].host, found[40].path, found[40].rule) == ("a.news1.com", "/x", "com/")
    assert [found[k].verdict for k in (0, 20, 41, 42)] == ["block", "allow", "block", "allow"]
    assert (found[43].host, found[44].path, found[44].rule) == ("", "", None)


def test_filters_keep_columns_of_any_name_and_type(spark):
    good = " ".join(f"word{k}" for k in range(60))  # made up, as all texts here
    names = ["_m", "_host", "host", "allowed_lines", "_found", "_hit", "found", "row", "rest", "part"]
    rows = [(k, f"{good} {k}" if k < 3 else None, "s") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", F.current_timestamp().alias("at"), F.lit(1).alias("one"), *(F.lit("x").alias(n) for n in names)
    )
    benchmark = spark.createDataFrame([("i", " ".join(f"word{k}" for k in range(12)))], "item_id string, text string")
    passed = quality.keep_good_documents(docs)
    assert passed.columns == docs.columns and sorted(r.doc_id for r in passed.collect()) == [0, 1, 2]
    cut = contamination.remove_items(contamination.find_items(docs, benchmark)).collect()
    assert {r.doc_id for r in cut} == {0, 1, 2, 3} and all(r._found == r._hit == "x" for r in cut)
    assert "word11" not in cut[0].text and "word12" in cut[0].text
    left = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert left[0].text == f"{good} 0" and left[1].text == "1" and left[3].text == ""
    assert all(r.one == 1 and r.at is not None and r.part == "x" for r in left.values())


def test_joined_words_are_split():
    assert urls.split_letters("spamfarm", {"spam": 5, "farm": 5, "a": 1}, 11) == ["spam", "farm"]


def test_names_are_split_as_by_all_words_at_once(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(60)] + ["b" * 64]
    pages = [(k, f"http://{''.join(rng.choices(words, k=3))}.org/{rng.choice(words)}_7/{'x' * 90}") for k in range(50)]
    html = " ".join(rng.choices(words, k=500))
    rows = [(k, url, html if k % 2 else None) for k, url in pages] + [(50, None, ""), (51, "://", "<p></p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    counts = Counter((html + " ") .split() * 25)
    assert {r.word: r.n for r in urls.count_words(table).collect()} == counts
    host, path = urls.host_and_path(F.col("url"))
    addresses = table.select("page_id", host.alias("host"), path.alias("path"))
    found = {k: Counter() for k in range(52)}
    for r in urls.split_addresses(addresses, urls.count_words(table)).collect():
        found[r.page_id][r.token] += 1

    def cost(parts):
        n = sum(counts.values()) + 1
        return sum(math.log(n / counts[w]) if w in counts else math.log(n) + len(w) * math.log(10) for w in parts)

    for page, url in pages:
        name = url[7 : url.index(".org")]
        own = [w.removeprefix("host ") for w in found[page].elements() if w.startswith("host ") and w != "host org"]
        if len(name) <= 14:
            cuts = itertools.product((False, True), repeat=len(name) - 1)
            ways = ("".join(c + " " * cut for c, cut in zip(name, (*way, False), strict=True)).split() for way in cuts)
            assert math.isclose(cost(own), min(map(cost, ways)))
        assert sorted("".join(own)) == sorted(name) and found[page]["path 7"] == 1
    assert not found[50] and not found[51]

"""Token counts, dataset manifests and hard negatives against plain versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives, manifest
from tarmac.llm.token_counts import count_tokens, split_text
from tarmac.llm.tokens import tokenizer_path


def _hash(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_are_those_of_the_library(spark, file):
    rng = random.Random(3)
    words = ["Alpha", "é", "don't", "12", "a  b", "\n", "<|endoftext|>", "</s>", "ñu,", "x" * 90, "的", "　", "_"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(30)] + [None, "", " ", " a ", "b" * 5000]
    path = tokenizer_path(file)
    if file.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in texts]
    else:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        expected = [len(model.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "id long, text string, n_bytes string")
    found = {r.id: r for r in count_tokens(docs, path, size=100).collect()}
    assert [found[k].n_tokens for k in range(len(texts))] == expected
    assert [found[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert count_tokens(docs.where("false"), path).isEmpty()


def test_texts_are_split_only_between_words():
    text = "aa bb  cc\ndd ee" * 20
    parts = list(split_text(text, 10))
    assert "".join(parts) == text and len(parts) > 10
    assert all(p[0] == " " and p[1].isalnum() for p in parts[1:])
    assert list(split_text("x" * 50, 10)) == ["x" * 50]


def _plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of the nodes, and for each the siblings before and after it by level."""
    proofs: list[list] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for s in starts:
            run = nodes[s : s + 16]
            for j in range(len(run)):
                for k in below[s + j]:
                    proofs[k].append((run[:j], run[j + 1 :]))
        below = [[k for group in below[s : s + 16] for k in group] for s in starts]
        nodes = [_hash(nodes[s : s + 16]) for s in starts]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    rows = [(k, "large", f"Text {k}") for k in range(5000)]  # more than one superblock
    rows += [(k, None, None if k % 2 else "") for k in range(17)]
    rows += [(1, "é", "x"), (1, "é", "x"), (None, "é", "y"), (7, "", "z"), (8, "single", "z")]
    random.Random(1).shuffle(rows)
    altered = {3, 4999}
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, text string, tree string")
    received = F.when(F.col("doc_id").isin(altered), F.lit("other")).otherwise(F.col("text"))
    found = manifest.prove_rows(docs, manifest.digest(["doc_id", "text"]), manifest.digest(["doc_id", received])).collect()

    def leaf(doc, text):
        return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text))

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {}
    for s in sources:
        leaves = [(r[0] is not None, r[0] or 0, leaf(r[0], r[2]), r[0]) for r in rows if r[1] == s]
        own[s] = sorted(leaves, key=lambda x: x[:3])
    subtrees = {s: _plain_tree([x[2] for x in own[s]]) for s in sources}
    root, tops = _plain_tree([subtrees[s][0] for s in sources])
    expected = []
    for s, top in zip(sources, tops, strict=True):
        for (_, _, digest, doc), proof in zip(own[s], subtrees[s][1], strict=True):
            text = "/".join("".join([*before, "*", *after]) for before, after in proof + top)
            expected.append((str(doc), str(s), digest, text, subtrees[s][0], root))
    assert sorted((str(r.id), str(r.source), r.leaf, r.proof, r.subroot, r.root) for r in found) == sorted(expected)
    assert {r.id for r in found if r.folded_root != r.root} == altered
    assert all(manifest.fold(r.leaf, r.proof) == root for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    leaf = manifest.digest(["doc_id"])
    (row,) = manifest.prove_rows(one, leaf, leaf).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == _hash(["1:1"]) and row.proof == ""
    assert manifest.prove_rows(one.where("false"), leaf, leaf).isEmpty()


def _plain_negatives(rows, is_anchor) -> set[tuple]:
    kept = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            kept[key] = (np.floor(256 * np.array([*vector, 0, 0, 0][:8], np.float64)), label)
    out = set()
    for a, (vector, label) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ vector), key, other) for key, (v, other) in kept.items() if key != a)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best]
            out |= {(a, positive, k + 1, s[1], -best, -s[0]) for k, s in enumerate(fitting[:3])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=8).astype(np.float32).tolist(), int(rng.integers(4))) for k in range(600)]
    rows += [(k, rows[10][1], k % 2) for k in range(600, 900)]  # a large group of copies under two labels
    rows += [(k, [1.0, float("nan")], 1) for k in (900, 910)] + [(920, None, 1), (930, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(940, [1.0, None], 2), (950, [float("inf")] * 8, 2), (960, rows[5][1][:5], 2), (970, [0.0] * 8, 9), rows[20], rows[33]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, score int")
    found = hard_negatives.mine_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0).collect()
    expected = _plain_negatives(rows, lambda k: k % 10 == 0)
    assert len(found) == len(expected) > 300 and set(map(tuple, found)) == expected
    assert hard_negatives.mine_negatives(vectors, F.lit(False)).isEmpty()
    assert hard_negatives.mine_negatives(vectors.where("false"), F.lit(True)).isEmpty()


def test_anchors_in_several_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=8).astype(np.float32).tolist(), k % 3) for k in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1000)
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert len(found) and set(map(tuple, found)) == _plain_negatives(rows, lambda k: k % 5 == 0)

"""What Python workers hold while they go through a corpus, on made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import batches, language_model, near_duplicates, repeats, tokens
from tarmac.llm.batches import BATCH_BYTES, SETTING
from tarmac.llm.text import shingle_sets, slices


def test_encoder_keeps_little_for_all_words_it_may_hold(monkeypatch):
    with open(tokens.tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = [" ".join(f"w{k * n}" for k in range(300)) for n in range(1, 6)]
    own, whole = tokens.Encoder(definition), Tokenizer.from_str(definition)
    list(own(pa.array(texts)))
    held = own.keys.nbytes + own.begins.nbytes + own.counts.nbytes
    assert held / len(own.keys) * tokens.KEPT_PIECES < 20e6
    monkeypatch.setattr(tokens, "KEPT_PIECES", 400)
    own = tokens.Encoder(definition)
    for text in texts * 2:
        assert next(own(pa.array([text]))).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert 0 < len(own.keys) <= 400


def test_language_model_takes_texts_in_small_batches(spark, monkeypatch):
    class Begun(Exception):
        pass

    def begin(_):
        raise Begun

    monkeypatch.setattr(language_model, "count_words", begin)
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, out boolean")
    spark.conf.unset(SETTING)
    with pytest.raises(Begun):
        language_model.score_texts(docs, docs.out)
    assert int(spark.conf.get(SETTING)) == BATCH_BYTES


def test_workers_give_back_what_a_task_took(monkeypatch):
    """Workers outlive their tasks, so each kind of task ends by giving back its memory, also where it fails."""
    given: list[int] = []
    monkeypatch.setattr(batches, "give_back_memory", lambda: given.append(1))
    texts = pa.record_batch({"doc_id": pa.array([1, 2]), "text": ["some made-up words " * 9, "others " * 9]})
    for task in (repeats._find_anchors(8), repeats._pack_rows(8), batches.tidy_batches(near_duplicates._sign(8, 80))):
        before = len(given)
        runs = list(task(iter([texts])))
        assert runs
        assert len(given) == before + 1
    before = len(given)
    with pytest.raises(KeyError):
        repeats._shared_anchors(8)(texts)
    assert len(given) == before + 1


def test_signature_runs_hold_every_signature():
    texts = pa.array([" ".join(f"w{n * k}" for k in range(40)) for n in (1, 2, 3)])
    batch = pa.record_batch({"doc_id": pa.array([7, 8, 9]), "text": texts})
    found = set()
    for run in near_duplicates._sign(5, 80)(iter([batch])):
        for bucket, keys, docs in zip(*(run[c].to_pylist() for c in ("bucket", "keys", "docs")), strict=True):
            keys = np.frombuffer(keys, np.uint64)
            assert (((keys >> np.uint64(32)) * np.uint64(5) >> np.uint64(32)) == bucket).all()
            found |= set(zip(np.frombuffer(docs, np.int64).tolist(), keys.tolist(), strict=True))
    sets = [s for part in slices(texts) for s in shingle_sets(part, near_duplicates.WORDS)]
    assert found == {(d, k) for d, s in zip((7, 8, 9), sets, strict=True) for k in near_duplicates.signatures(s).tolist()}

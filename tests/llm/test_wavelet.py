"""Wavelet-matrix shards: exact round trips and queries against plain arrays."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from litsieve.llm import bpe, wavelet


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 5000])
def test_matrix_answers_like_an_array(n):
    ids = np.random.default_rng(n).zipf(1.3, n).astype(np.uint64).clip(0, 999).astype(np.uint32)
    built = wavelet.WaveletMatrix.build(ids, 10)
    matrix, ends = wavelet.WaveletMatrix.from_bytes(built.to_bytes(np.array([n])))
    assert ends.tolist() == [n]
    assert (matrix.tokens() == ids).all()
    assert (matrix.access(np.arange(n)) == ids).all()
    for token in {1, 2, 7, 999, 500}:
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, n // 3, n // 2) == (ids[n // 3:n // 2] == token).sum()


def test_words_are_encoded_as_by_the_library(monkeypatch):
    monkeypatch.setattr(wavelet, "WORD_CACHE_ENTRIES", 300)
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = wavelet.LibraryWords(file.read())
    rng = np.random.default_rng(3)
    letters = [*"aB'sΣ9.,\x01\x1c\x85 \n\u0308\ua82c\u0c5c\u1c89\u00a0漢é", "<|endoftext|>", " ", "I'LL"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 12))) for _ in range(3000)]
    library = Tokenizer.from_file(bpe.default_tokenizer())
    for at in range(0, len(texts), 500):
        ids, cuts = encoder.encode([t.encode() for t in texts[at:at + 500]])
        for text, a, b in zip(texts[at:], cuts[:-1], cuts[1:]):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_texts_side_by_side_are_encoded_as_by_the_library():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = wavelet.LibraryWords(file.read())
    rng = np.random.default_rng(4)
    letters = [*"aBHhI'sSΣ9.,=<|!( \n\x01\u0331\u0338\u0307é漢", "I'LL", "'S", "word", "Word"]
    special = ["<|endoftext|>", "<|ENDOFTEXT|>"]
    library = Tokenizer.from_file(bpe.default_tokenizer())
    for k in range(60):
        chosen = letters + special * (k % 3 == 0)
        texts = ["".join(rng.choice(chosen, rng.integers(0, 12))) for _ in range(50)]
        raw = [t.encode() for t in texts]
        ids, cuts = encoder.encode_block(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        for text, a, b in zip(texts, cuts[:-1], cuts[1:], strict=True):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_case_and_signs_make_no_new_words():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = wavelet.LibraryWords(file.read())
    text = np.frombuffer(b"Trial (trial) TRIAL, trial. trial; trial: trial! trial", np.uint8)
    encoder.encode_block(text, np.array([0, len(text)]))
    assert sorted(encoder) == sorted([b"trial", b"(", b")", b",", b".", b";", b":", b"!"])


def test_documents_come_back_in_order(spark, tmp_path):
    texts = {5: "The cat sat.", 1: None, 9: "", 3: "don't " * 50, 4: "The cat sat.", 7: "é 漢字 <|endoftext|>x", 8: "a b"}
    library = Tokenizer.from_file(bpe.default_tokenizer())
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, start int")
    path = str(tmp_path / "shards")
    wavelet.write_shards(docs.repartition(3), bpe.default_tokenizer(), path, 2, shard_tokens=20)
    shards = spark.read.parquet(path)
    got = {r["doc_id"]: r for r in wavelet.id_checksums(wavelet.read_documents(shards)).collect()}
    start = 0
    for doc_id in sorted(texts):
        want = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    wavelet.write_shards(docs, bpe.default_tokenizer(), str(tmp_path / "none"), 2)
    shards = spark.read.schema("part int, before long, n_tokens long, ids array<bigint>, file binary")
    assert wavelet.read_documents(shards.parquet(str(tmp_path / "none"))).collect() == []

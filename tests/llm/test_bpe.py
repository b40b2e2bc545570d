"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from litsieve.llm import bpe

TEXTS = [
    None, "", " \t\n", "The cat sat.  On\tthe mat!", "don't I'LL 'S we've", "a<|endoftext|>b <|startoftext|>",
    "ΑΣ ΟΔΟΣ. Σ", "é é x y a\u0085b", "İstanbul ǅ 漢字123 ４５", "\x00\x01 a​b 😀😀 ¨",
    "w" * 3000, "ab" * 2000 + " end", "the the the", "the the the",
]


def test_ids_and_strings_equal_the_library(spark):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    assert len(got) == len(TEXTS)
    for doc_id, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id]["ids"] == want, text
        assert got[doc_id]["decoded"] == library.decode(want, skip_special_tokens=False)


def test_rare_characters_are_read_as_the_library_reads_them():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    encoder, library, rng = bpe.WordEncoder(spec), Tokenizer.from_str(spec), random.Random(2)
    texts = [f"a{chr(c)}b" for c in range(0x80, 0x20000) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 7 == 0)]
    texts += ["".join(rng.choices("aB'9\u0308\ua82c\u0c5c\u1c89\u0130Σ. ", k=8)) for _ in range(2000)]
    texts.append("<|endoftext|>a" * 20_000)
    for text, want in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.ids(text.encode()), dtype=np.int32).tolist() == want.ids, text[:20]


def test_empty_table(spark):
    path = bpe.default_tokenizer()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, path), path).collect() == []

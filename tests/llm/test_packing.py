"""Packed sequences hold every token once, without gaps or overflow."""

from __future__ import annotations

import collections
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from burnbook.llm.packing import first_fit_decreasing, packed_sequences
from tests.llm.texts import documents, odd_texts, prose


def test_every_token_is_packed_once(spark):
    texts = odd_texts() | {10 + i: " ".join(prose(i, 7 * i + 1)) for i in range(60)} | {
        100: " ".join(prose(1, 20_000)), 101: "it's <|endoftext|> 3.14 é ́x ﬁ İ", 102: "A" * 5000}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed_sequences(documents(spark, texts)).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) <= total // 2048 + 2


def test_first_fit_decreasing():
    bins, offsets = first_fit_decreasing(np.array([3, 6, 5, 4, 2]), 10)
    assert bins.tolist() == [1, 0, 1, 0, 1] and offsets.tolist() == [5, 0, 0, 6, 8]
    assert first_fit_decreasing(np.array([], np.int64), 10)[0].size == 0


def test_empty_table(spark):
    assert packed_sequences(documents(spark, {1: "a"}).limit(0)).count() == 0

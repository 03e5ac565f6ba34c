"""Byte tokens against the tokenizers library, which encodes and decodes whole texts."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from burnbook.llm import byte_tokens
from burnbook.llm.byte_tokens import ChunkTokens, decode_tokens, decoded, encode_texts, sufficient_lookahead
from tests.llm.texts import documents, odd_texts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_tokens.default_tokenizer())


@pytest.fixture(scope="module")
def lookahead():
    with open(byte_tokens.default_tokenizer(), encoding="utf-8") as file:
        return sufficient_lookahead(json.load(file)["model"]["merges"])


def mixed_texts(seed: int, n: int) -> list[str]:
    """Made-up strings full of runs, odd white space, special tokens and rare characters."""
    rng = random.Random(seed)
    parts = [" ", "  ", "\n", "\t ", "\u3000", "\x1c", "a", "thee", "'re", "42", "!!", "<|endoftext|>", "<|endof", "é",
             "中文", "\U0001F600", "\u0558", "-" * 40, "=" * 70, "x" * 9, "The", "\x00", "\u200d"]
    return ["".join(rng.choice(parts) * rng.choice((1, 1, 2, 5)) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_lookahead_of_a_small_merge_list():
    # A following c takes b from ab, which leaves a; nothing reaches further back.
    assert sufficient_lookahead([("b", "c"), ("a", "b")]) == 2
    assert sufficient_lookahead([]) == 0


def test_ids_equal_the_library(library, lookahead):
    chunks = ChunkTokens(byte_tokens.default_tokenizer(), lookahead)
    for text in mixed_texts(1, 3000):
        found = np.frombuffer(b"".join(chunks.encode(text)), np.int32).tolist()
        assert found == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_runs_need_no_more_than_a_window(library, lookahead):
    chunks, rng = ChunkTokens(byte_tokens.default_tokenizer(), lookahead), random.Random(2)
    for letters in ("e", "ab", "=", "-=", "é", "etaoin", " "):
        text = "".join(rng.choice(letters) for _ in range(20_011))
        found = np.frombuffer(b"".join(chunks.encode(text)), np.int32).tolist()
        assert found == library.encode(text, add_special_tokens=False).ids, letters


def test_decoding_holds_back_unfinished_characters(library):
    rng, table = random.Random(3), byte_tokens.token_bytes(byte_tokens.default_tokenizer())
    for _ in range(500):
        ids = [rng.randrange(300) for _ in range(rng.randint(0, 40))]
        assert "".join(decoded(np.array(ids, np.int32), table, size=3)) == library.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(spark, library, monkeypatch):
    texts = odd_texts() | {100 + i: t for i, t in enumerate(mixed_texts(4, 50))} | {900: "word " * 300_000, 901: "z" * 200_000}
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in decode_tokens(encode_texts(docs.union(docs.where("doc_id = 3")))).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        assert rows[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["text"] == (text or "")
    assert encode_texts(docs.limit(0)).count() == 0

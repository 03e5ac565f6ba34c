"""Documents as token sequences of fixed length: first-fit decreasing in randomised groups.

A document's tokens are cut into full sequences and a rest. Documents are dealt out by a hash to
groups of bounded size, and each group packs its pieces on its own, longest first, into the first
sequence with room. A tournament tree over the free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burnbook.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_PIECES = 20_000
# Distinct words whose tokens a task remembers.
REMEMBERED_WORDS = 1_000_000
# Byte-level vocabularies write each byte as one letter: a printable Latin-1 character stands for itself,
# and the other bytes take the characters from 256 on, in order.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}
LATIN_END = "\u0180"


class TokenIds:
    """Token ids of texts for a tokenizer that drops white space and case: words are encoded once and reused."""

    def __init__(self, path: str):
        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def _learn(self, words: set[bytes]) -> None:
        """Encodes new words. A full stop or comma after a letter is always a token of its own.

        A word of Latin letters alone needs neither normalisation nor splitting and goes to the model
        directly, which takes less than half the time.
        """
        ended = {w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        others, model = [], self.tokenizer.model
        for word in ({w[:-1] for w in ended} | {b".", b","} | (words - ended)).difference(self.known):
            if word.isalpha():
                # ASCII letters stand for themselves.
                self.known[word] = array("I", [token.id for token in model.tokenize(word.decode("ascii").lower())]).tobytes()
                continue
            plain = word.decode("utf-8", "replace").lower()
            if plain.isalpha() and max(plain) < LATIN_END:
                byte_letters = plain.encode().decode("latin-1").translate(BYTE_LETTERS)
                self.known[word] = array("I", [token.id for token in model.tokenize(byte_letters)]).tobytes()
            else:
                others.append(word)
        plain = [word.decode("utf-8", "replace") for word in others]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, then the end token."""
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        # Special tokens are written in lower case and begin with "<|": such texts keep their case.
        split = [(text if b"<|" in text else text.lower()).split() for text in raw]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, words
        self._learn(new)
        end = array("I", [END_TOKEN]).tobytes()
        for words in split:
            yield np.frombuffer(b"".join([*map(self.known.__getitem__, words), end]), np.uint32)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece: longest first, into the first bin with enough room."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            node += free[node] < length
        bins[piece], offsets[piece] = node - leaves, room - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _cut(path: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds(path)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                some, rows = batch.slice(part, 500), []
                texts = [t or "" for t in some.column(1).to_pylist()]
                for row, found in enumerate(ids(texts)):
                    for start in range(0, len(found), SEQUENCE_TOKENS):
                        piece = found[start:start + SEQUENCE_TOKENS]
                        rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(found)))
                at, *columns = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(at), *columns], ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _packed(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["length", "id", "start"], kind="stable", ignore_index=True)
    bins, offsets = first_fit_decreasing(group["length"].to_numpy(), SEQUENCE_TOKENS)
    return group.assign(sequence_id=group["pack"].astype("int64") * 2**32 + bins, offset=offsets).drop(columns="pack")


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per piece: where its tokens stand in the document, in which sequence and at what offset.

    Every document ends with an end token, so null and empty texts give a piece of that token alone.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers. Sequences hold
    at most 2048 tokens. Repeated rows are packed each; other columns are not read. The tokenizer is
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    of = docs.schema["id"].dataType.simpleString()
    pieces = stored(docs.mapInArrow(
        _cut(path), f"id {of}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    group = F.expr(f"pmod(xxhash64(id, doc_tokens, 7), {groups})")
    packed = pieces.withColumn("pack", group).groupBy("pack").applyInPandas(
        _packed, f"id {of}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
                 " sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_column)

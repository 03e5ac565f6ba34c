"""Texts to byte-level BPE tokens and back, as streams with constant memory.

Merges look only a bounded distance back: whatever follows a text, its tokens further than that from
the end stay as they are. The distance follows from the merge list. A run of any length is therefore
encoded window by window; tokens leave as soon as they are stable, and the next window starts after
them. Decoding appends each token's bytes to a decoder that holds back unfinished characters.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space as the tokenizers library sees it. No token reaches from another character into white space,
# and none from a plain word into a full stop or comma.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(rf" ?[A-Za-z]+(?=[ \n.,]|\Z)|\n(?=[A-Za-z])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PLAIN_WORD = re.compile(" ?[A-Za-z]{1,99}")
SAFE_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
SLICE_CHARACTERS = 1_000_000
REMEMBERED_CHUNKS = 400_000
REMEMBERED_LENGTH = 100
BATCH_ROWS = 500
# A space in the letters of byte-level vocabularies, see ``byte_of_letter``.
SPACE_LETTER = chr(256 + 32)


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How far before the end of a text later text can still change its tokens, in bytes.

    A change spreads to the left from a token only by a merge with its left neighbour, and each such
    merge comes later in the list than the one before. Going through the list backwards gives the
    longest way for every token.
    """
    reach: dict[str, int] = defaultdict(int)
    for left, right in reversed(list(merges)):
        reach[right] = max(reach[right], len(left) + max(reach[left], reach[left + right]))
    return max(reach.values(), default=0)


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable Latin-1 byte as itself and the others as letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeStream:
    """Tokens of one run of byte letters that arrives in parts."""

    def __init__(self, model, lookahead: int):
        self.model, self.lookahead, self.held = model, lookahead, ""
        self.window = max(1024, 4 * lookahead)

    def feed(self, letters: str) -> Iterator[int]:
        """The ids that have become stable; fewer letters than a window wait for more."""
        self.held += letters
        if len(self.held) < self.window:
            return
        end, settled = 0, len(self.held) - self.lookahead
        for token in self.model.tokenize(self.held):
            if end + len(token.value) > settled:
                break
            end += len(token.value)
            yield token.id
        self.held = self.held[end:]

    def finish(self) -> Iterator[int]:
        held, self.held = self.held, ""
        return (token.id for token in self.model.tokenize(held))


class ChunkTokens(dict):
    """Chunk of text -> its token ids as bytes of 32-bit integers; short chunks are remembered."""

    def __init__(self, path: str, lookahead: int):
        super().__init__()
        self.tokenizer, self.lookahead = Tokenizer.from_file(path), lookahead
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                if self.special else r"(?!)")

    def _run(self, letters: str) -> Iterator[int]:
        stream = MergeStream(self.tokenizer.model, self.lookahead)
        for at in range(0, len(letters), stream.window):
            yield from stream.feed(letters[at:at + stream.window])
        yield from stream.finish()

    def _ids(self, chunk: str) -> Iterator[int]:
        for part in self.parts.split(chunk):
            if part in self.special:
                yield self.special[part]
            elif part:
                for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    yield from self._run(letters)

    def __missing__(self, chunk: str) -> bytes:
        # A plain word is one run, whose letters stand for themselves.
        plain = PLAIN_WORD.fullmatch(chunk) is not None
        tokens = self.tokenizer.model.tokenize(chunk.replace(" ", SPACE_LETTER)) if plain else ()
        found = array("I", [t.id for t in tokens] if plain else self._ids(chunk)).tobytes()
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids, slice by slice."""
        start = 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + SLICE_CHARACTERS) if len(text) - start > SLICE_CHARACTERS else None
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, CHUNK.findall(text, start, end)))
            start = end


def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    tokenizer, letters = Tokenizer.from_file(path), byte_of_letter()
    table = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        table[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()
    return table


def decoded(ids: np.ndarray, table: list[bytes], size: int = SLICE_CHARACTERS) -> Iterator[str]:
    """Text of the ids, slice by slice; bytes that form no character become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), size):
        yield machine.decode(b"".join(map(table.__getitem__, ids[start:start + size].tolist())))
    yield machine.decode(b"", final=True)


def _encoder(path: str, lookahead: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ChunkTokens(path, lookahead)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                found = [b"".join(chunks.encode(text or "")) for text in some.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), ids], ["id", "ids"])
    return encode


def _decoder(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                texts = [None if ids.values is None else "".join(decoded(ids.values.to_numpy(), table)) for ids in some.column(1)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])
    return decode


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id and the token ids (``ids``, an array) of every row, in the order of the text.

    The ids equal those of the tokenizers library for the same file, without special tokens added.
    Null and empty texts give an empty array, repeated rows one result each; other columns are not
    read. The tokenizer is ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` unless a path is given.
    """
    path = tokenizer_path or default_tokenizer()
    with open(path, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    lookahead = sufficient_lookahead(m if isinstance(m, list) else m.split(" ") for m in merges)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    of = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_encoder(path, lookahead), f"id {of}, ids array<int>").withColumnRenamed("id", id_column)


def decode_tokens(rows: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id",
                  ids_column: str = "ids") -> DataFrame:
    """Id, ``ids`` and ``text`` of every row; null ids give a null text, no ids an empty one."""
    rows = rows.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    of = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(_decoder(tokenizer_path or default_tokenizer()), f"id {of}, ids array<int>, text string")
    return out.withColumnsRenamed({"id": id_column, "ids": ids_column})

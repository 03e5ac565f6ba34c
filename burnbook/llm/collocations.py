"""Phrases whose words occur together more often than apart, per language.

Every word starts a suffix of up to three words. Suffixes go to buckets by their two leading words, and
each bucket sorts its suffixes with a three-way quicksort that moves on to the next word in the part
equal to the pivot. The size of an equal part is the count of a phrase, and a part that is smaller than
the least count is abandoned, whatever is still unsorted in it.

Very common words would overload a bucket. At most a thousand words can make up a thousandth of the
text each; a pair of two such words is spread over the buckets by the third word, and counted by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnbook.llm.storage import stored
from burnbook.llm.words import mixed

LONGEST = 3
# Separators of pieces become line feeds, tabs spaces, capital letters small ones.
_LETTERS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t" + bytes(range(65, 91)), b"\n" * 9 + b" " + bytes(range(97, 123)))
# Stands between pieces: no word holds a capital letter.
BREAK = b" A "
# A block of text is full at so many words or different ones; a part of a long text adds at most PART_WORDS.
# So a word's number within a block has 21 bits, and three of them fit into 64.
BLOCK_WORDS, BLOCK_VOCABULARY, PART_WORDS, CODE_BITS = 4_000_000, 1_000_000, 1_000_000, 21
CODE_MASK = (1 << CODE_BITS) - 1
BUCKET_WORDS = 4_000_000
COMMON_SHARE = 1000
REMEMBERED_WORDS = 500_000


def pieces_as_words(text: str | None) -> list[bytes]:
    """The words of a text in order, and ``A`` at the end of every piece."""
    return ((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS) + b"\n").replace(b"\n", BREAK).split()


def word_key(lang: str, word: bytes) -> int:
    """A 64-bit key of a word in a language; 0 means no word."""
    return xxhash.xxh3_64_intdigest(lang.encode() + b"\n" + word) or 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def packed():
        for lang, found in counts.items():
            found.pop(b"A", None)
            words = list(found)
            keys = np.fromiter((word_key(lang, w) for w in words), np.uint64, len(words)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array([lang] * len(words), pa.string()),
                 pa.array([w.decode("utf-8", "replace") for w in words], pa.string()), pa.array(found.values(), pa.int64())],
                ["key", "lang", "word", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts.setdefault(lang, Counter()).update(pieces_as_words(text))
        if sum(map(len, counts.values())) > REMEMBERED_WORDS:
            yield from packed()
    yield from packed()


class Block:
    """The words of some texts, numbered as they come."""

    def __init__(self):
        self.codes: dict[str, dict[bytes, int]] = {}
        self.keys, self.parts, self.size = [0], [], 0

    def full(self) -> bool:
        return self.size >= BLOCK_WORDS or len(self.keys) >= BLOCK_VOCABULARY

    def add(self, lang: str, words: list[bytes], ahead: int = 0) -> None:
        """``ahead``: so many words at the end belong to the next part and start no suffixes here."""
        known = self.codes.setdefault(lang, {b"A": 0})
        for word in set(words).difference(known):
            known[word] = len(self.keys)
            self.keys.append(word_key(lang, word))
        codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        after = np.concatenate([codes[1:], np.zeros(2, np.int64)])
        packed = codes << 2 * CODE_BITS | after[:-1] << CODE_BITS | after[1:]
        packed = packed[:len(words) - ahead]
        self.parts.append(packed[(packed >> 2 * CODE_BITS > 0) & (packed >> CODE_BITS & CODE_MASK > 0)])
        self.size += len(words)

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the words by number, the different suffixes of two words or more, and their counts."""
        return np.array(self.keys, np.uint64), *np.unique(np.concatenate(self.parts), return_counts=True)


def _columns(packed: np.ndarray) -> list[np.ndarray]:
    return [packed >> 2 * CODE_BITS, packed >> CODE_BITS & CODE_MASK, packed & CODE_MASK]


def _to_bytes(keys: np.ndarray, packed: np.ndarray, counts: np.ndarray, press) -> bytes:
    """Suffixes of one bucket: the words' keys, then sorted suffixes as differences, then counts."""
    used = np.unique(np.concatenate([[0], *_columns(packed)]))
    number = np.zeros(len(keys), np.int64)
    number[used] = np.arange(len(used))
    one, two, three = (number[c] for c in _columns(packed))
    steps = np.diff(one << 2 * CODE_BITS | two << CODE_BITS | three, prepend=0)
    # Bytes of equal weight stand together, which compresses well.
    body = steps.view(np.uint8).reshape(-1, 8).T.tobytes() + counts.astype(np.uint32).tobytes()
    return np.array([len(used), len(packed)], np.int64).tobytes() + keys[used].tobytes() + press.compress(body)


def _from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' keys, the suffixes as packed numbers of words, and their counts."""
    words, rows = np.frombuffer(data, np.int64, 2)
    body = zstandard.decompress(data[16 + 8 * words:])
    steps = np.frombuffer(body, np.uint8, 8 * rows).reshape(8, -1).T.copy().view(np.int64).ravel()
    return np.frombuffer(data, np.uint64, words, 16), np.cumsum(steps), np.frombuffer(body, np.uint32, rows, 8 * rows)


def _route(common: np.ndarray, buckets: int):
    def send(block: Block, press) -> Iterator[tuple[int, bytes]]:
        keys, packed, counts = block.suffixes()
        one, two, three = _columns(packed)
        is_common = np.isin(keys, common)
        spread = is_common[one] & is_common[two]
        # Pairs of common words: their suffixes count for three words only, so the pair goes along without a third.
        pairs, place = np.unique(packed[spread] >> CODE_BITS << CODE_BITS, return_inverse=True)
        bucket = mixed(mixed(keys[one]) + keys[two])
        bucket[spread] = mixed(bucket[spread] + keys[three[spread]])
        bucket = (bucket % np.uint64(buckets)).astype(np.int64) + buckets * spread
        pair_bucket = (mixed(mixed(keys[pairs >> 2 * CODE_BITS]) + keys[_columns(pairs)[1]]) % np.uint64(buckets)).astype(np.int64)
        pair_counts = np.bincount(place, counts[spread], len(pairs)).astype(np.int64)
        bucket, packed = np.concatenate([bucket, pair_bucket]), np.concatenate([packed, pairs])
        counts = np.concatenate([counts, pair_counts])
        order = np.argsort(bucket.astype(np.min_scalar_type(2 * buckets)), kind="stable")
        bucket, packed, counts = bucket[order], packed[order], counts[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(bucket)]):
            yield int(bucket[start]), _to_bytes(keys, packed[start:end], counts[start:end], press)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, block = zstandard.ZstdCompressor(level=1), Block()

        def sent():
            for at, data in send(block, press):
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([data], pa.binary())], ["bucket", "suffixes"])

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = pieces_as_words(text)
                for at in range(0, len(words), PART_WORDS):
                    part = words[at:at + PART_WORDS + LONGEST - 1]
                    block.add(lang, part, ahead=max(0, len(part) - PART_WORDS))
                    if block.full():
                        yield from sent()
                        block = Block()
        if block.size:
            yield from sent()
    return route


def frequent_phrases(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lengths, places and counts of all beginnings of the suffixes that occur ``least`` times or more.

    ``words`` has one row per word of the suffixes and one column per suffix; a place is the column of
    some suffix with the phrase. A quicksort over all parts at once: each turn splits every part at the
    word of one of its suffixes into less, equal and greater.
    """
    suffix = np.random.default_rng(0).permutation(words.shape[1])
    part, depth = np.zeros(len(suffix), np.int64), np.zeros(min(1, len(suffix)), np.int64)
    while len(suffix):
        word = words[depth[part], suffix]
        pivot = np.empty(len(depth), words.dtype)
        pivot[part] = word
        pivot = pivot[part]
        part = 3 * part + (word >= pivot) + (word > pivot)
        size = np.bincount(part, counts[suffix], 3 * len(depth))
        place = np.empty(len(size), np.int64)
        place[part] = suffix
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        alive = size >= least
        found = np.flatnonzero(alive[1::3]) * 3 + 1
        yield depth[found], place[found], size[found].astype(np.int64)
        alive &= depth < len(words)
        going = alive[part]
        suffix, part, depth = suffix[going], (np.cumsum(alive) - 1)[part[going]], depth[alive]


def _sorter(buckets: int, least: int):
    def sort(bucket: tuple, table: pa.Table) -> pa.Table:
        keys, packed, counts = zip(*map(_from_bytes, table["suffixes"].to_pylist()))
        all_keys, number = np.unique(np.concatenate(keys), return_inverse=True)
        number = np.split(number.astype(np.int32), np.cumsum([len(k) for k in keys])[:-1])
        words = np.concatenate([np.stack([own[c] for c in _columns(p)]) for own, p in zip(number, packed)], axis=1)
        length, place, count = (np.concatenate(c) for c in zip(*frequent_phrases(words, np.concatenate(counts), least)))
        phrase = all_keys[words[:, place]]
        phrase[2, length < 3] = 0
        # Spread buckets hold only a part of a pair's suffixes. A third word 0 is none: the pair counts, not the three.
        whole = (length == 3) & (phrase[2] > 0) | (length == 2) & (bucket[0].as_py() < buckets)
        return pa.table([*(pa.array(k[whole].view(np.int64)) for k in phrase), pa.array(count[whole])],
                        names=["first", "second", "third", "a"])
    return sort


def phrase_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Word keys (``third`` is 0 for pairs) and count of every phrase of two or three words."""
    total = words.agg(F.sum("n")).first()[0] or 0
    common = [r["key"] for r in words.where(F.col("n") * COMMON_SHARE > total).select("key").collect()]
    buckets = -(-total // BUCKET_WORDS) or 1
    routed = texts.mapInArrow(_route(np.array(common, np.int64).view(np.uint64), buckets), "bucket long, suffixes binary")
    # A task takes about one bucket, however many there are.
    return routed.repartition(2 * buckets, "bucket").groupBy("bucket").applyInArrow(_sorter(buckets, least), "first long, second long, third long, a long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a a / (left right)), exact for counts of up to 14 digits."""
    whole = lambda name: F.col(name).cast("decimal(14,0)")
    return F.call_function("div", whole(a) * whole(a) * F.lit(1_000_000).cast("decimal(7,0)"), whole(left) * whole(right))


def _best(rows: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` rows per language. Slices are ranked first, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = rows.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    part = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= keep)
    return part.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= keep)


def collocations(docs: DataFrame, keep: int = 2000, least: int = 10, covered_percent: int = 50,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``keep`` phrases of two or three words per language that stand out most from their parts.

    A-Z are lowered. Phrases lie within pieces of text between ``. , ; : ! ?`` and line ends. A phrase
    with ``a`` occurrences, at least ``least``, scores ``floor(1000000 a a / (l r))`` at the cut where that
    is lowest; ``l`` and ``r`` count its two parts, ``n`` all words of the language. A pair is left out if
    one phrase of three words around it makes up ``covered_percent`` of its occurrences. Ties go to the
    greater ``a``, then the smaller phrase. Null texts have no words, a null language is ``und``; repeated
    rows count each, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "key long, lang string, word string, n long")
                   .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    phrases = stored(phrase_counts(texts, words, least), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.where(F.col("n") >= least)
    pairs = stored(
        phrases.where("third = 0").drop("third")
        .join(known.select(F.col("key").alias("first"), "lang", F.col("word").alias("one"), F.col("n").alias("l")), "first")
        .join(known.select(F.col("key").alias("second"), F.col("word").alias("two"), F.col("n").alias("r")), "second"), "pairs")
    front = pairs.select("first", "second", "lang", F.concat_ws(" ", "one", "two").alias("front"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    back = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("two").alias("last"),
                        F.col("a").alias("r1"), F.col("r").alias("r2"))
    threes = phrases.where("third <> 0")
    around = (threes.select("a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"))
              .groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer")))
    two = (pairs.join(around, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
           .select("lang", F.concat_ws(" ", "one", "two").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score")))
    cuts = F.least(*[F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
    three = (threes.join(front, ["first", "second"]).join(back, ["second", "third"])
             .select("lang", F.concat_ws(" ", "front", "last").alias("phrase"), "a", cuts.alias("cut"))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    return (_best(two.unionByName(three), keep).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

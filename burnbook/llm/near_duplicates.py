"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact check.

1. One pass over the texts gives each document the set of its word shingles, kept as a digest of
   the set, its size and a MinHash signature. Equal sets form a class with one representative.
2. Representatives that agree in a whole band of their signature share a bucket. Within a bucket
   every member is compared with one elected member rather than with all others. The bucket is
   done when all members lie in one component; while it isn't, further members are elected, and
   what is then still apart is compared with all others. Crowded buckets do this in blocks within
   tasks, so that their pairs never become rows.
3. A pair's signatures are compared batch by batch. After each batch the posterior probability
   that the similarity reaches the threshold is bounded from the matches so far; a pair below the
   chosen miss probability goes. Survivors are verified on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnbook.llm.components import connected_components
from burnbook.llm.storage import stored
from burnbook.llm.words import WordHashes, spaced_words, window_hashes
from burnbook.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 values: a pair of similarity 0.75 shares no band with probability 5e-6.
BANDS, BAND_VALUES = 32, 4
BATCH = 32
MISS_PROBABILITY = 1e-5
# Elections go on while they halve the pairs that are still apart and more than so many for each
# bucket entry are left. All pairs that remain are then compared: so many signatures cost less than
# another election.
PAIRS_PER_MEMBER = 100
# A bucket of more members is crowded. Crowds are compared in blocks of so many members or shingles.
CROWD, BLOCK_MEMBERS, BLOCK_SHINGLES = 50, 1000, 1_000_000

_SIZE = BANDS * BAND_VALUES
_random = np.random.default_rng(20_011)
_FACTORS = _random.integers(0, 2**32, (_SIZE, 1), np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (_SIZE, 1), np.uint32)


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a text of fewer words is one shingle."""
    words = hashes.of(spaced_words(text))
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set, in blocks to bound the memory."""
    least = np.full(_SIZE, 2**32 - 1, np.uint32)
    low = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(low), 4096):
        np.minimum(least, (low[start:start + 4096] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def least_matches(threshold: float, miss: float = MISS_PROBABILITY) -> list[int]:
    """For each number of compared batches, the matches a pair needs to stay.

    With a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior, whose mass
    above the threshold equals a binomial sum. A pair stays while that mass is ``miss`` or more.
    """
    needed = []
    for n in range(BATCH, _SIZE + 1, BATCH):
        mass = m = 0
        while m <= n:
            mass += math.comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
            if mass >= miss:
                break
            m += 1
        needed.append(m)
    return needed


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        keys, sizes, signatures = [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py(), hashes)
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            sizes.append(len(found))
            signatures.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(signatures, pa.binary())], ["id", "set_key", "n_shingles", "signature"])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures leave the threshold possible, judged batch by batch."""
    needed = least_matches(SIMILARITY_PERCENT / 100)
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, _SIZE)
                       for c in ("sig_a", "sig_b"))
        alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for turn, least in enumerate(needed):
            part = slice(turn * BATCH, (turn + 1) * BATCH)
            matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that reach the threshold on their full shingle sets."""
    hashes, last, left = WordHashes(), None, None
    for batch in batches:
        kept = []
        for i, (a, b) in enumerate(zip(batch.column("text_a"), batch.column("text_b"), strict=True)):
            a, right = a.as_py(), shingles(b.as_py(), hashes)
            if a != last:
                last, left = a, shingles(a, hashes)
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= SIMILARITY_PERCENT * (len(left) + len(right) - common):
                kept.append(i)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The plausible pairs (a, b) that are near-duplicates."""
    of = pairs.schema["a"].dataType.simpleString()
    near = stored(pairs, "plausible")
    named = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(texts.join(broadcast_if_small(named), "id", "left_semi"), "texts")
    return (near.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .mapInArrow(_verified, f"a {of}, b {of}"))


def _open_pairs(buckets: DataFrame) -> int:
    """Pairs that share a bucket but not a component; pairs in several buckets count in each."""
    sizes = buckets.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
    pairs = sizes.groupBy("bucket").agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("n"))
    return int(pairs.agg(F.coalesce(F.sum("n") / 2, F.lit(0))).first()[0])


def _linked(values: np.ndarray, component: np.ndarray, side: np.ndarray, sets: list[np.ndarray] | None,
            one_block: bool) -> list[tuple[int, int]]:
    """Rows in different components that are plausible pairs or, if the sets are there, near-duplicates.

    With the sets, one link joins two components for good, so that a large group gives few links.
    """
    needed, found, component = least_matches(SIMILARITY_PERCENT / 100), [], component.copy()
    if sets:
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    for row in range(len(values)):
        others = component != component[row]
        others &= np.arange(len(values)) > row if one_block else side > side[row]
        others = np.flatnonzero(others)
        matches = np.zeros(len(others), np.int64)
        for turn, least in enumerate(needed):
            part = slice(turn * BATCH, (turn + 1) * BATCH)
            matches += (values[others, part] == values[row, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if sets and len(others):
            own = np.zeros(len(vocabulary), np.int32)
            own[places[starts[row]:starts[row] + sizes[row]]] = 1
            common = np.add.reduceat(own[places], starts)[others]
            others = others[100 * common >= SIMILARITY_PERCENT * (sizes[row] + sizes[others] - common)]
            for other in others:
                if component[other] != component[row]:
                    found.append((row, int(other)))
                    component[component == component[other]] = component[row]
        else:
            found += [(row, other) for other in others.tolist()]
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs in different components, from rows sorted by group and block pair.

    ``bytes`` holds the lowest byte of each signature value. Chance agreement only adds matches, so
    no pair is lost by it.
    """
    waiting = None

    def pairs(group: pa.Table) -> pa.RecordBatch:
        values = np.frombuffer(b"".join(group["bytes"].to_pylist()), np.uint8).reshape(-1, _SIZE)
        sure = group["set"][0].is_valid
        sets = [np.frombuffer(s, np.uint64) for s in group["set"].to_pylist()] if sure else None
        found = _linked(values, group["component"].to_numpy(), group["side"].to_numpy(), sets,
                        group["i"][0] == group["j"][0])
        ids = [group["id"].take(pa.array([f[k] for f in found], pa.int64())).combine_chunks() for k in (0, 1)]
        return pa.RecordBatch.from_arrays([*ids, pa.array([sure] * len(found), pa.bool_())], ["a", "b", "sure"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")])
        ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *ends], ends, strict=False):
            yield pairs(table.slice(start, end - start))
        waiting = table.slice(ends[-1] if len(ends) else 0)
    if waiting:
        yield pairs(waiting)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for row in range(batch.num_rows):
            found = shingles(batch.column(1)[row].as_py(), hashes).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([found], pa.binary())], ["id", "set"])


def _remaining_links(buckets: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between all members that share a bucket but not a component.

    Small buckets give plausible pairs, which are then verified one by one. Crowded ones with the same
    first member become one group, whose members bring their shingle sets along: a group is dealt out in
    blocks, and each task compares two blocks on signatures and sets and returns links only.
    """
    of = buckets.schema["id"].dataType.simpleString()
    counts = buckets.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.min("component").alias("x"),
        F.max("component").alias("y")).where("x <> y").select("bucket", "n", "first")
    open_ones = stored(buckets.join(counts, "bucket"), "open")
    short = F.concat(*[F.substring("signature", 1 + 4 * i, 1) for i in range(_SIZE)]).alias("bytes")
    signed = sketches.select("id", "n_shingles", short)
    small = open_ones.where(F.col("n") <= CROWD).join(signed, "id").select(
        "bucket", F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(0).alias("side"), "id", "component", "bytes",
        F.lit(None).cast("binary").alias("set"))

    crowds = stored(open_ones.where(F.col("n") > CROWD).select(
        F.xxhash64("first").alias("bucket"), "id", "component").distinct().join(signed, "id"), "crowds")
    blocks = crowds.groupBy("bucket").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    sets = docs.join(broadcast_if_small(crowds.select("id").distinct()), "id", "left_semi").mapInArrow(
        _sets, f"id {of}, set binary")
    crowded = (crowds.join(blocks, "bucket").join(sets, "id")
               .withColumn("own", F.expr("pmod(hash(id), blocks)"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       F.expr("int(own > other)").alias("side"), "id", "component", "bytes", "set"))
    found = stored(small.union(crowded).repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
                   .mapInArrow(_compared, f"a {of}, b {of}, sure boolean").distinct(), "compared")
    return found.where("sure").select("a", "b").union(_confirmed(found.where("not sure").select("a", "b"), docs))


def _elected_pairs(buckets: DataFrame, sketches: DataFrame, turn: int) -> DataFrame:
    """Plausible pairs of a member and the one its bucket elects this turn, in different components."""
    of, signed = buckets.schema["id"].dataType.simpleString(), sketches.select("id", "signature")
    order = F.struct(F.xxhash64(F.lit(turn), "id") if turn else F.lit(0).alias("r"), "id", "component")
    elected = stored(buckets.groupBy("bucket").agg(F.min(order).alias("e")), "elected")
    pairs = (buckets.join(elected, "bucket").where("component <> e.component")
             .select(F.greatest("id", "e.id").alias("b"), F.least("id", "e.id").alias("a")).distinct())
    return (pairs.join(signed.toDF("a", "sig_a"), "a").join(signed.toDF("b", "sig_b"), "b")
            .mapInArrow(_plausible, f"a {of}, b {of}"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the intersection of their shingle sets is at least 75 % of the
    union. ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    that has this id. Texts that are null or without words have no shingles and are linked with
    nothing. Rows without an id are kept and have no component. Repeated rows give repeated rows.
    Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    of = docs.schema["id"].dataType.simpleString()
    sketches = stored(docs.mapInArrow(
        _sketched, f"id {of}, set_key binary, n_shingles bigint, signature binary"), "sketches")
    classes = stored(sketches.where("id is not null and set_key is not null")
                     .groupBy("set_key").agg(F.min("id").alias("id")), "classes")
    firsts = stored(sketches.join(classes, ["id", "set_key"], "left_semi").dropDuplicates(["id"]), "firsts")

    part = [F.substring("signature", 1 + 4 * BAND_VALUES * i, 4 * BAND_VALUES) for i in range(BANDS)]
    members = firsts.select("id", F.explode(F.array(
        *[F.xxhash64(F.lit(i), p) for i, p in enumerate(part)])).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = stored(shared, "shared")
    members = stored(members.join(shared, "bucket", "left_semi"), "members")

    component = firsts.select("id", F.col("id").alias("component"))
    buckets, links, turn, before = members.withColumn("component", F.col("id")), None, 0, math.inf
    while True:
        open_pairs = _open_pairs(buckets)
        if not open_pairs:
            break
        last = open_pairs <= PAIRS_PER_MEMBER * buckets.count() or 2 * open_pairs > before
        found = stored(_remaining_links(buckets, firsts, docs) if last
                       else _confirmed(_elected_pairs(buckets, firsts, turn), docs), "links")
        links = found if links is None else links.union(found)
        component = firsts.select("id").join(stored(connected_components(links), "components"), "id", "left")
        component = component.select("id", F.coalesce("component", "id").alias("component"))
        if last:
            break
        buckets, turn = stored(members.join(component, "id"), "buckets"), turn + 1
        before = open_pairs

    classes = classes.join(component, "id").select("set_key", "component")
    return sketches.join(classes, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))

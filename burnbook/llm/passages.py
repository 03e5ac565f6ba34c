"""Long passages that documents share, small edits included: seeds, collinear chains, alignment.

1. Every run of six words is looked up in all other documents. Each document that holds a run is joined
   with the first that does and with the one before it, not with all, so a passage that stands in thousands
   of documents gives two links for each and no more. Runs travel in packed blocks, one for each range of
   hashes. A block keeps only the first and the last holder of a run and joins those between them on the
   spot, so a run that millions of documents hold stays small too.
2. The shared runs of two documents are chained: in the same order in both, with a cost for gaps. A
   Fenwick tree over the positions in the first document finds each best predecessor.
3. The words under a chain are aligned and extended at both ends. Passages that are long and similar
   enough remain, each with the earliest document that explains it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnbook.llm.storage import stored
from burnbook.llm.words import WordHashes, spaced_words, window_hashes
from burnbook.operators.joins import broadcast_if_small

SEED_WORDS = 6
# Of an unbroken row of shared runs, every eighth is chained, and the last.
STEP = 8
LEAST_WORDS, LEAST_IDENTITY = 40, 0.8
# A run adds its words to a chain's score; every word between runs, in either text, costs this much.
GAP_COST = 0.1
# A block of documents is packed when it holds so many words; a range of hashes covers so many bytes of text.
BLOCK_WORDS, RANGE_BYTES = 1_000_000, 16_000_000
# The upper bits of a run's hash choose its range, the rest tells the runs of a range apart.
SEED_BITS = 40
RUN = np.dtype([("seed", "<u8"), ("doc", "<u4"), ("at", "<u4")])
LINK = np.dtype([("doc", "<u4"), ("source", "<u4"), ("places", "<i8")])
# Words travel in blocks; an alignment may reach this far beyond its chain.
BLOCK, MARGIN = 64, 64


def recurring(seed: np.ndarray, doc: np.ndarray, at: np.ndarray, inner: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(own, source) indices of runs: each run of a later holder with its seed's first and previous holder.

    ``doc`` numbers the documents by id. A run's second place in a document goes with its second place in the
    source, and so on, from the start again where the source has fewer, so that texts which repeat themselves
    make a few long chains and not one for each repeat. With ``inner``, the last holder of each seed is left out.
    """
    order = np.argsort(seed)
    same = seed[order[1:]] == seed[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((at[order], doc[order], seed[order]))]
    if not len(order):
        return order, order
    index, seed, doc = np.arange(len(order)), seed[order], doc[order]
    starts = np.append(True, seed[1:] != seed[:-1])
    first = np.maximum.accumulate(np.where(starts, index, 0))
    heads = starts | np.append(True, doc[1:] != doc[:-1])
    holder = np.maximum.accumulate(np.where(heads, index, 0))
    places = np.diff(np.append(np.flatnonzero(heads), len(order)))[np.cumsum(heads) - 1]
    later = holder != first
    if inner:
        ends = np.append(np.flatnonzero(starts)[1:], len(order)) - 1
        later &= holder != holder[ends][np.cumsum(starts) - 1]
    later = index[later]
    previous = holder[holder[later] - 1]
    further = previous != first[later]
    own, source = np.concatenate([later, later[further]]), np.concatenate([first[later], previous[further]])
    return order[own], order[source + (own - holder[own]) % places[source]]


def thinned(x: np.ndarray, y: np.ndarray) -> tuple[list[int], list[int]]:
    """Shared runs by position, without most of those inside an unbroken row of them."""
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    starts = np.ones(len(x) + 1, bool)
    starts[1:-1] = (np.diff(x) != 1) | (np.diff(y) != 1)
    index = np.arange(len(x))
    since = index - np.maximum.accumulate(np.where(starts[:-1], index, 0))
    kept = (since % STEP == 0) | starts[1:]
    x, y = x[kept], y[kept]
    order = np.lexsort((y, x))
    return x[order].tolist(), y[order].tolist()


def chains(x: list[int], y: list[int]) -> list[list[int]]:
    """Groups of runs in the same order in both texts; ``x`` ascends, ``y`` are the other positions."""
    rank = {value: i + 1 for i, value in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before, waiting = [0.0] * len(x), [-1] * len(x), []
    for i, (a, b) in enumerate(zip(x, y, strict=True)):
        while waiting and x[waiting[0]] < a:
            j = waiting.pop(0)
            entry, at = (score[j] + GAP_COST * (x[j] + y[j]), j), rank[y[j]]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (-np.inf, -1), rank[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        score[i] = SEED_WORDS + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
        waiting.append(i)
    found, used = [], [False] * len(x)
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            found.append(chain[::-1])
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short word lists."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == word, row[:-1] + 1, 0)))
    return int(row[-1])


def _extension(a: np.ndarray, b: np.ndarray) -> int:
    """Words by which two texts stay alike, read onwards from here: the best prefix of the comparison."""
    n = min(len(a), len(b))
    if not n:
        return 0
    gain = np.cumsum(np.where(a[:n] == b[:n], 1, -3))
    return int(gain.argmax()) + 1 if gain.max() > 0 else 0


def _widened(left: tuple, right: tuple, core: tuple[int, int, int]) -> tuple[int, int]:
    """Words to add before and after a core so that it is long enough and as similar as it can be.

    ``left`` and ``right`` are the two texts before the core, read backwards, and after it; ``core`` is its
    length, the longer of its lengths in both texts, and its matches.
    """
    length, longer, matches = core
    equal = [np.append(0, np.cumsum(a[:n] == b[:n])) for a, b in (left, right) for n in [min(len(a), len(b), LEAST_WORDS)]]
    if matches + equal[0][-1] + equal[1][-1] < LEAST_IDENTITY * LEAST_WORDS:
        return 0, 0
    added = np.add.outer(np.arange(len(equal[0])), np.arange(len(equal[1])))
    identity = np.where(length + added >= LEAST_WORDS, np.add.outer(*equal) + matches, -1) / (longer + added)
    back, onwards = np.unravel_index(identity.argmax(), identity.shape)
    return int(back), int(onwards)


def align(left: np.ndarray, right: np.ndarray, x: list[int], y: list[int]) -> tuple[int, int, int, int, float]:
    """(start, end, other start, other end, identity) of the passage around a chain of shared runs."""
    matches, at, to = 0, x[0], y[0]
    for a, b in zip(x[1:], y[1:], strict=True):
        if a - at == b - to:
            matches += int((left[at:a] == right[to:b]).sum())
        else:
            matches += _common(left[at:a], right[to:b])
        at, to = a, b
    before, after = (left[:x[0]][::-1], right[:y[0]][::-1]), (left[at:], right[to:])
    back, onwards = _extension(*before), _extension(*after)
    if at + onwards - x[0] + back < LEAST_WORDS:
        # Edits near the ends can stop the extension early.
        back, onwards = _widened(before, after, (at - x[0], max(at - x[0], to - y[0]), matches))
    matches += int((left[x[0] - back:x[0]] == right[y[0] - back:y[0]]).sum())
    matches += int((left[at:at + onwards] == right[to:to + onwards]).sum())
    start, end, other, other_end = x[0] - back, at + onwards, y[0] - back, to + onwards
    return start, end, other, other_end, matches / max(end - start, other_end - other)


def _bytes(rows: np.ndarray) -> bytes:
    """Rows byte plane by byte plane: the planes that are all zero take no room once compressed."""
    return rows.view(np.uint8).reshape(len(rows), rows.itemsize).T.tobytes()


def _rows(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _numbered(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different ids in order, and the place of each row's id among them."""
    coded = ids.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), number[coded.indices.to_numpy()]


def _packed(ids: pa.Array, words: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """A block of documents: one row for each range of hashes, and one with the links made here."""
    ids, number = _numbered(ids)
    sizes = np.array([len(w) for w in words])
    ends = np.repeat(np.cumsum(sizes), sizes)
    # Runs that reach into the next document are none.
    whole = np.flatnonzero(np.arange(len(ends)) + SEED_WORDS <= ends)
    seed = window_hashes(np.concatenate(words), SEED_WORDS)[whole]
    doc, at = np.repeat(number, sizes)[whole], (whole - (ends - np.repeat(sizes, sizes))[whole]).astype(np.uint32)
    own, source = recurring(seed, doc, at, inner=True)
    links = np.empty(len(own), LINK)
    links["doc"], links["source"] = doc[own], doc[source]
    links["places"] = at[own].astype(np.int64) << 32 | at[source]
    # Dealt by the block's first id. By a run, a passage that stands in every block would gather all links in one range.
    rows = [(zlib.crc32(str(ids[0]).encode()) % ranges, ids, None, _bytes(links))] if len(own) else []

    kept = np.ones(len(seed), bool)
    kept[own] = False
    seed, doc, at = seed[kept], doc[kept], at[kept]
    part = ((seed >> np.uint64(SEED_BITS)) % np.uint64(ranges)).astype(np.uint16 if ranges < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    part, packed = part[order], np.empty(len(order), RUN)
    packed["seed"], packed["at"] = seed[order] & np.uint64((1 << SEED_BITS) - 1), at[order]
    doc = doc[order]
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
    for start, end in zip(cuts, [*cuts[1:], len(part)], strict=False):
        changes = np.append(True, doc[start + 1:end] != doc[start:end - 1])
        packed["doc"][start:end] = np.cumsum(changes) - 1
        rows.append((int(part[start]), ids.take(pa.array(doc[start:end][changes])), _bytes(packed[start:end]), None))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(r[1]) for r in rows)]), pa.int32()),
                                     pa.concat_arrays([r[1] for r in rows]) if rows else ids[:0])
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), lists, pa.array([r[2] for r in rows], pa.binary()),
         pa.array([r[3] for r in rows], pa.binary())], ["range", "ids", "runs", "links"])


def _seeded(ranges: int):
    """Packs the runs of all texts, a block of documents at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            start, words, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                words.append(hashes.of(spaced_words(text.as_py())))
                size += len(words[-1])
                if size >= BLOCK_WORDS or i == batch.num_rows - 1:
                    yield _packed(batch.column(0)[start:i + 1], words, ranges)
                    start, words, size = i + 1, [], 0

    return pack


def _linked(blocks: pa.Table) -> pa.Table:
    """The links of one range of hashes, with those that its blocks already made."""
    lists = blocks["ids"].combine_chunks()
    ids, number = _numbered(lists.flatten())
    offsets = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
    runs, links = [np.empty(0, RUN)], [np.empty(0, LINK)]
    for offset, run, link in zip(offsets, blocks["runs"], blocks["links"], strict=False):
        for data, kind, found in ((run, RUN, runs), (link, LINK, links)):
            if data.is_valid:
                found.append(_rows(data.as_py(), kind))
                for column in {"doc", "source"} & set(kind.names):
                    found[-1][column] = number[found[-1][column] + offset]
    runs, links = np.concatenate(runs), np.concatenate(links)
    own, source = (runs[rows] for rows in recurring(runs["seed"], runs["doc"], runs["at"]))
    return pa.table({
        "id": ids.take(pa.array(np.concatenate([links["doc"], own["doc"]]))),
        "source": ids.take(pa.array(np.concatenate([links["source"], source["doc"]]))),
        "places": np.concatenate([links["places"], own["at"].astype(np.int64) << 32 | source["at"]])})


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, xs, ys = [], [], []
        for i, places in enumerate(batch.column("places")):
            places = places.values.to_numpy()
            x, y = thinned(places >> 32, places & 0xFFFFFFFF)
            for chain in chains(x, y):
                rows.append(i)
                xs.append([x[k] for k in chain])
                ys.append([y[k] for k in chain])
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(at), batch.column("source").take(at), pa.array(xs, pa.list_(pa.int32())),
             pa.array(ys, pa.list_(pa.int32()))], ["id", "source", "x", "y"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows, numbers, words = [], [], []
        for i, text in enumerate(batch.column(1)):
            found = (hashes.of(spaced_words(text.as_py())) >> np.uint64(32)).astype("<u4").tobytes()
            for start in range(0, len(found), 4 * BLOCK):
                rows.append(i)
                numbers.append(start // (4 * BLOCK))
                words.append(found[start:start + 4 * BLOCK])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                          pa.array(numbers, pa.int32()), pa.array(words, pa.binary())],
                                         ["doc", "block", "words"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start_word", "end_word", "source_start", "source_end", "identity"]
    for batch in batches:
        rows, found = [], []
        for i, (x, y, blocks) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("x", "y", "blocks")), strict=True)):
            sides, first = [], []
            for side in (0, 1):
                own = sorted({b["block"]: b["words"] for b in blocks if b["side"] == side}.items())
                first.append(own[0][0] * BLOCK)
                sides.append(np.frombuffer(b"".join(w for _, w in own), "<u4"))
            start, end, other, other_end, identity = align(
                *sides, [v - first[0] for v in x], [v - first[1] for v in y])
            if end - start >= LEAST_WORDS and identity >= LEAST_IDENTITY:
                rows.append(i)
                found.append((start + first[0], end + first[0], other + first[1], other_end + first[1], identity))
        at = pa.array(rows, pa.int64())
        columns = [pa.array([f[k] for f in found], pa.float64() if k == 4 else pa.int64()) for k in range(5)]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("source").take(at), *columns],
                                         ["id", "source", *names])


def _unexplained(found: DataFrame) -> DataFrame:
    """``found`` without the rows that say nothing new.

    Such a row's passage is also found in a still earlier document, and its source's own passage in an
    earlier one too. Ends may differ by less than a run of six words.
    """
    known = stored(found.groupBy("id").agg(F.collect_list(F.struct(
        F.col("source").alias("of"), "start_word", "end_word")).alias("known")), "known")
    covers = lambda c, start, end: ((c["start_word"] < F.col(start) + SEED_WORDS) & (c["end_word"] > F.col(end) - SEED_WORDS))
    rows = found.join(known, "id").join(
        known.select(F.col("id").alias("source"), F.col("known").alias("source_known")), "source", "left")
    again = F.exists("known", lambda c: (c["of"] < F.col("source")) & covers(c, "start_word", "end_word"))
    source_again = F.exists("source_known", lambda c: covers(c, "source_start", "source_end"))
    return rows.where(~(again & F.coalesce(source_again, F.lit(False)))).select(found.columns)


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per passage of 40 words or more that also stands in an earlier document.

    Columns: the document's id, ``source_`` id of the document with a smaller id, and the word ranges in
    both, ends exclusive, with the share of equal words. A passage that stands in several earlier documents
    is given with the first that explains it. Words are split at ASCII white space, A-Z lowered. Null and short texts give no
    rows, nor do rows without an id or repeats inside one document. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    of = docs.schema["id"].dataType.simpleString()
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = docs.mapInArrow(_seeded(size // RANGE_BYTES + 1), f"range int, ids array<{of}>, runs binary, links binary")
    links = blocks.groupBy("range").applyInArrow(_linked, f"id {of}, source {of}, places bigint")
    pairs = links.groupBy("id", "source").agg(F.collect_list("places").alias("places")).where("size(places) > 1")
    chained = stored(pairs.mapInArrow(_chained, f"id {of}, source {of}, x array<int>, y array<int>")
                     .withColumn("chain", F.xxhash64("id", "source", "x", "y")), "chains")

    reach = lambda c: F.expr(f"""sequence(greatest({c}[0] - {MARGIN}, 0) div {BLOCK},
                                          ({c}[size({c}) - 1] + {MARGIN}) div {BLOCK})""")
    wanted = chained.select("chain", F.lit(0).alias("side"), F.col("id").alias("doc"), F.explode(reach("x")).alias("block")).union(
        chained.select("chain", F.lit(1), "source", F.explode(reach("y")))).withColumn("block", F.col("block").cast("int"))
    named = chained.select(F.explode(F.array("id", "source")).alias("id")).distinct()
    blocks = docs.join(broadcast_if_small(named), "id", "left_semi").mapInArrow(
        _blocks, f"doc {of}, block int, words binary")
    gathered = wanted.join(blocks, ["doc", "block"]).groupBy("chain").agg(
        F.collect_list(F.struct("side", "block", "words")).alias("blocks"))
    # Several chains can lie in one passage.
    found = stored(chained.join(gathered, "chain").mapInArrow(
        _aligned, f"id {of}, source {of}, start_word bigint, end_word bigint, source_start bigint, "
                  "source_end bigint, identity double").distinct(), "aligned")
    return _unexplained(found).withColumnsRenamed({"id": id_column, "source": f"source_{id_column}"})

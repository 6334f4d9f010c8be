"""Remove every passage of a given length that a corpus holds more than once.

A string is repeated if it starts at two places. Suffixes that share their first
bytes lie next to each other once sorted, so the work is a suffix sort, cut into
buckets that many tasks sort by themselves:

* Every start of a string belongs to the rarest-looking bytes inside it (the
  smallest hash of a few bytes, its anchor). Equal strings have equal anchors, so
  only suffixes of one anchor need comparing. Starts in a row with one anchor form a stretch.
* Equal stretches are counted and not sorted. Only stretches that share an anchor
  with different ones are sorted.
* Suffixes are compared through prefix polynomial hashes: a binary search finds
  how far two of them agree, and a mergesort puts them in order. The bytes of
  neighbours are then compared, so a hash collision cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.batches import parts
from canteenwatch.llm.tables import stored

ANCHOR_BYTES = 40
# An anchor with more different stretches than this has its strings compared in
# many tasks, each string by its own content.
BUCKET_STRETCHES = 4_000
BATCH_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
HALF = np.uint64(32)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class PrefixHashes:
    """Hashes of all substrings of ``data``, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        powers, inverses = (np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        powers[0] = inverses[0] = 1
        self.inverses = np.cumprod(inverses)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(_CODES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverses[start]


def stretches(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of ``length`` bytes into stretches with one anchor each.

    ``text`` holds texts one after another, between ``bounds``. Returns, per stretch, its
    text, first start, number of starts, the distance from its first start to the anchor, and the anchor.
    """
    texts = np.flatnonzero(np.diff(bounds) >= length)
    if not len(texts):
        return (np.zeros(0, np.int64),) * 5
    hashes = PrefixHashes(text).of(np.arange(len(text) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    # The smallest hash of each window and its place: minima from both ends of fixed blocks.
    window = length - ANCHOR_BYTES + 1
    # 32 bits of each, so that a window has the same anchor wherever it stands.
    keys = np.full(-(-len(hashes) // window) * window + window, np.uint64(_MASK))
    keys[:len(hashes)] = (hashes >> HALF << HALF) | np.arange(len(hashes), dtype=np.uint64)
    blocks = keys.reshape(-1, window)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    sizes = np.diff(bounds)[texts] - length + 1
    owner = np.repeat(texts, sizes)
    start = np.arange(len(owner)) + np.repeat(bounds[texts] - np.cumsum(sizes) + sizes, sizes)
    anchor = (np.minimum(backward[start], forward[start + window - 1])
              & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    runs = np.diff(np.append(first, len(start)))
    return (owner[first], start[first] - bounds[owner[first]], runs, anchor[first] - start[first],
            hashes[anchor[first]].view(np.int64))


def _less(data: np.ndarray, hashes: PrefixHashes, one: np.ndarray, other: np.ndarray, length: int,
          ties: np.ndarray) -> np.ndarray:
    """Whether the string at ``one`` comes before that at ``other``; ``ties`` says so for equal ones."""
    low, high = np.zeros(len(one), np.int64), np.full(len(one), length)
    while True:  # the strings agree in ``low`` bytes and at most in ``high``
        middle = (low + high + 1) // 2
        if (low == high).all():
            break
        same = hashes.of(one, middle) == hashes.of(other, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    inside = np.minimum(low, length - 1)
    return np.where(low == length, ties, data[one + inside] < data[other + inside])


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of ``starts`` by their first ``length`` bytes within each group; groups come one after another."""
    hashes = PrefixHashes(data)
    order = np.arange(len(starts))
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(edges, len(starts)))
    first, size = np.repeat(edges, sizes), np.repeat(sizes, sizes)
    rank = np.arange(len(starts)) - first
    width = 1
    while len(sizes) and width < sizes.max():
        # Every suffix of two neighbouring sorted blocks moves by how many of the other block come before it.
        mine = rank // width
        low = (mine ^ 1) * width
        moving = np.flatnonzero(low < size)
        begin = first[moving] + low[moving]
        end = np.minimum(begin + width, first[moving] + size[moving])
        right = (mine[moving] & 1).astype(bool)  # equal suffixes of the left block stay before it
        left, until = begin.copy(), end.copy()
        while True:
            open_ = np.flatnonzero(left < until)
            if not len(open_):
                break
            middle = (left[open_] + until[open_]) // 2
            before = _less(data, hashes, starts[order[middle]], starts[order[moving[open_]]], length, right[open_])
            left[open_] = np.where(before, middle + 1, left[open_])
            until[open_] = np.where(before, until[open_], middle)
        place = np.arange(len(starts))
        place[moving] = first[moving] + (mine[moving] & ~1) * width + rank[moving] % width + left - begin
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, width * 2
    return order


def repeated_starts(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that another start of its group begins too."""
    order = sort_suffixes(data, starts, group, length)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    repeated = np.zeros(len(starts), bool)
    wrong = []
    for low in range(0, len(order) - 1, 50_000):  # bytes of neighbours decide, not their hashes
        one, other = order[low:low + 50_000], order[low + 1:low + 50_001]
        one = one[:len(other)]
        differ = strings[starts[one]] != strings[starts[other]]
        at = differ.argmax(axis=1)
        equal = ~differ[np.arange(len(at)), at]
        together = group[one] == group[other]
        repeated[one[equal & together]] = repeated[other[equal & together]] = True
        misplaced = together & ~equal & (data[starts[one] + at] > data[starts[other] + at])
        wrong.append(group[one[misplaced]])
    for number in np.unique(np.concatenate(wrong)) if wrong else ():  # a collision misled the sort
        members = np.flatnonzero(group == number)
        by_text = sorted((strings[start].tobytes(), i) for start, i in zip(starts[members], members))
        for _, equal in groupby(by_text, key=lambda pair: pair[0]):
            equal = [i for _, i in equal]
            repeated[equal] = len(equal) > 1
    return repeated


# ------------------------------------------------------------------- Spark

_STRETCHES = "doc_id long, mark long, start int, n_starts int, lead int, anchor long, digest binary"


def _find_stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "n", BATCH_BYTES):
            texts = part.column("data").to_pylist()
            data = b"".join(texts)
            bounds = np.cumsum([0, *map(len, texts)])
            owner, start, runs, lead, anchor = stretches(np.frombuffer(data, np.uint8), bounds, length)
            at = bounds[owner] + start
            digests = [blake2b(data[a:b], digest_size=16).digest()
                       for a, b in zip(at.tolist(), (at + runs + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), part.column("mark").take(pa.array(owner)),
                 *(pa.array(x, pa.int32()) for x in (start, runs, lead)), pa.array(anchor, pa.int64()),
                 pa.array(digests, pa.binary())],
                ["doc_id", "mark", "start", "n_starts", "lead", "anchor", "digest"])
    return find


def _sort_buckets(length: int):
    """Sort the suffixes of whole buckets; rows come ordered by anchor."""
    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        anchors, digests, counts, runs, leads, texts = zip(*rows)
        data = np.frombuffer(b"".join(texts), np.uint8)
        runs, leads = np.array(runs), np.array(leads)
        begin = np.cumsum([0, *map(len, texts)])[:-1]
        owner = np.repeat(np.arange(len(runs)), runs)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        # Equal strings have equal anchors at equal places.
        bucket = np.cumsum(np.append(0, np.diff(np.array(anchors)) != 0))[owner]
        order = np.lexsort((leads[owner] - offset, bucket))
        ahead = (leads[owner] - offset)[order]
        group = np.cumsum(np.append(0, (np.diff(bucket[order]) != 0) | (np.diff(ahead) != 0)))
        found = np.zeros(len(owner), bool)
        found[order] = repeated_starts(data, (begin[owner] + offset)[order], group, length)
        found &= np.array(counts)[owner] == 1  # the others are repeated as a whole
        edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
        edge[:-1][(offset == 0) & found] = 1
        first = np.flatnonzero(edge[:-1] == 1)
        # A range ends before the next one, the next gap or the end of its stretch.
        stop = np.flatnonzero(found & np.append((offset[1:] == 0) | ~found[1:], True)) if len(found) else first
        who = owner[first].tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array([anchors[i] for i in who], pa.int64()), pa.array([digests[i] for i in who], pa.binary()),
             pa.array(offset[first], pa.int32()), pa.array(offset[stop] + 1, pa.int32())],
            ["anchor", "digest", "low", "high"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            bucket = list(bucket)
            waiting += bucket
            size += sum(len(row[-1]) for row in bucket)
            if size > BATCH_BYTES // 2:
                yield ranges(waiting)
                waiting, size = [], 0
        if waiting:
            yield ranges(waiting)
    return sort


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, mark, low, high``: bytes ``low`` to ``high`` of a text that lie in repeated strings of ``length`` bytes.

    Ranges of one text can overlap. ``mark`` is the text's checksum. Repeated rows repeat each
    other's strings.
    """
    texts = _texts(docs).where(F.col("n") >= length)
    found = stored(texts.mapInArrow(_find_stretches(length), _STRETCHES), "stretches")
    shared = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    places = stored(found.join(shared, "anchor", "left_semi"), "shared_stretches")

    kinds = stored(places.groupBy("anchor", "digest").agg(
        F.count("*").alias("places"), F.min_by(F.struct("doc_id", "mark", "start", "n_starts", "lead"), F.struct(
            "doc_id", "mark", "start")).alias("at")), "stretch_kinds")
    whole = kinds.where("places > 1").select("anchor", "digest", F.lit(0).alias("low"), F.col("at.n_starts").alias("high"))
    # Stretches found once are sorted with the others of their anchor.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("places").alias("least")).where(
        "kinds > 1 and least = 1").select("anchor", (F.col("kinds") > BUCKET_STRETCHES).alias("large"))
    wanted = kinds.join(mixed, "anchor").groupBy("at.doc_id", "at.mark").agg(F.collect_list(F.struct(
        "anchor", "digest", "places", "at.n_starts", "at.lead", "large", "at.start")).alias("wanted"))
    cut = stored(_with_texts(docs, wanted, "inner").select("data", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.digest", "w.places", "w.n_starts", "w.lead",
        F.substring("data", F.col("w.start") + 1, F.col("w.n_starts") + length - 1).alias("text"), "w.large"), "sorted_stretches")

    buckets = cut.where("not large").drop("large")
    in_buckets = buckets.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_buckets(length), "anchor long, digest binary, low int, high int")
    strings = cut.where("large").select("anchor", "digest", "places", "text", F.explode(
        F.sequence(F.lit(0), F.col("n_starts") - 1)).alias("low")).select(
        "anchor", "digest", "places", "low", F.sha2(F.substring("text", F.col("low") + 1, length), 256).alias("string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    in_large = strings.where("places = 1").join(twice, "string", "left_semi").select(
        "anchor", "digest", "low", (F.col("low") + 1).alias("high"))
    repeated = stored(whole.unionByName(in_buckets).unionByName(in_large), "repeated_stretches")
    return places.join(repeated, ["anchor", "digest"]).select(
        "doc_id", "mark", (F.col("start") + F.col("low")).alias("low"),
        (F.col("start") + F.col("high") + length - 1).alias("high"))


def _texts(docs: DataFrame) -> DataFrame:
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long"), F.crc32(data).alias("mark"), data.alias("data"),
                       F.octet_length(data).alias("n"))


def _with_texts(docs: DataFrame, per_text: DataFrame, how: str) -> DataFrame:
    """Join on doc_id and checksum, so that rows that share an id or have none keep to their own text."""
    other = per_text.withColumnsRenamed({"doc_id": "_id", "mark": "_mark"})
    texts = _texts(docs)
    return texts.join(other, texts["doc_id"].eqNullSafe(other["_id"]) & (texts["mark"] == other["_mark"]), how)


_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, "n", BATCH_BYTES):
        texts = part.column("data").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        ranges = part.column("ranges")
        spans = ranges.flatten()
        begin = np.repeat(bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy())
        covered = np.zeros(len(data) + 1, np.int32)  # ranges that begin at a byte, less those that end there
        np.add.at(covered, begin + spans.field("low").to_numpy(), 1)
        np.add.at(covered, begin + spans.field("high").to_numpy(), -1)
        removed = np.cumsum(covered)[:-1] > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        starts = bounds[:-1][np.diff(bounds) > 0]
        opens[starts] = removed[starts]
        n_removed, n_spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (removed, opens))
        offsets = bounds - np.append(0, np.cumsum(n_removed))
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[~removed])])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (np.diff(bounds), n_removed, n_spans)), kept],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes found elsewhere too.

    ``doc_id, n_bytes, n_removed, n_spans, kept``: ``kept`` joins the remaining bytes, ``n_spans``
    counts the removed runs. Strings are compared as they stand in the input, in the same text
    too, and never reach from one text into another. A null text counts as empty; repeated
    rows of ``length`` bytes or more lose all their bytes; no rows give none.
    """
    ranges = repeated_passages(docs, length).groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))
    return _with_texts(docs, ranges, "left").select("doc_id", "data", "n", "ranges").mapInArrow(_remove, _KEPT)

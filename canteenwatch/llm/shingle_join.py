"""Find all pairs of texts that share most of their five-word shingles.

Every shingle flips one bit of a parity sketch, so two sketches differ in at
most as many bits as the sets differ in shingles. The sketch is cut into parts.
Sets with a Jaccard similarity of 0.8 or more differ in so few shingles that
some part of one, among a known number of its rarest parts, must be the same
in the other: texts are joined on these parts, the pairs are filtered by the
distance of short sketches and verified on the shingles themselves. Taking the
rarest parts keeps texts apart that share no more than a common passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteenwatch.llm.components import components
from canteenwatch.llm.tables import stored

SHINGLE_WORDS = 5
# A link needs 100 * shared shingles >= SIMILARITY_PERCENT * all shingles of the two.
SIMILARITY_PERCENT = 80
# Sets of one size band cut their sketches into the same parts. Below the first
# bound every shingle is a part; each band reaches to BAND_RATIO times its bound.
FIRST_BAND, BAND_RATIO = 64, 3
# Shingles a part holds on average in the smallest sets of a band. The largest
# have 2.4; parts without a shingle are then far too few to break the guarantee.
PART_SHINGLES = 0.8
SHORT_SKETCH_BITS = 1024
# Shingles are counted in this many buckets, whatever the number of texts.
COUNT_BITS = 20
# Texts handled at a time, in bytes, to bound the memory of a task.
BATCH_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = np.array([pow(int(_BASE), k + 7, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The set of shingle hashes of each text, sorted; empty for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text of fewer than five words has one shingle, its whole sequence.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    in_word = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13)))])
    change = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = change[::2], change[1::2]
    power, back = (np.full(len(data) + 1, factor, np.uint64) for factor in (_BASE, _INVERSE))
    power[0] = back[0] = 1
    power, back = np.cumprod(power), np.cumprod(back)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:-1], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)]).tolist()
    n_windows = max(len(words) - SHINGLE_WORDS + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for k in range(SHINGLE_WORDS):
        windows += words[k:k + n_windows] * _PLACE[k]
    windows = _mix(windows)
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= SHINGLE_WORDS:
            sets.append(np.unique(windows[low:high - SHINGLE_WORDS + 1]))
        else:
            few = words[low:high]
            sets.append(_mix(np.array([(few * _PLACE[:len(few)]).sum() + np.uint64(len(few))])) if len(few)
                        else np.zeros(0, np.uint64))
    return sets


def _band(n: int) -> tuple[int, int]:
    """Bound of the size band of a set of ``n`` shingles, and of the next one."""
    low, high = 0, FIRST_BAND
    while n >= high:
        low, high = high, high * BAND_RATIO
    return low, high


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _part_keys(shingles: np.ndarray, commonness: np.ndarray, bound: int, needed: int) -> np.ndarray:
    """Names of the ``needed`` rarest sketch parts, cut as the band from ``bound`` on cuts them.

    A part is as rare as its rarest shingle; of equally rare parts the fullest come first.
    The exclusive or of one random number per flipped bit names the bits set in a part.
    """
    bits = _mix(shingles + np.uint64(bound))
    if not bound:
        return bits[np.lexsort((bits, commonness))[:needed]]
    part = shingles % np.uint64(round(bound / PART_SHINGLES))
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(part[order]) != 0]))
    names = np.bitwise_xor.reduceat(bits[order], first)
    held = np.diff(np.append(first, len(part)))
    rarest = np.minimum.reduceat(commonness[order], first)
    return names[np.lexsort((names, -held, rarest))[:needed]]


def join_keys(shingles: np.ndarray, magnitudes: np.ndarray) -> np.ndarray:
    """Part names such that any two similar sets have one in common.

    A set of n shingles differs from a similar one in at most n / 4 shingles (at
    80 percent), hence in at most as many of its parts. So of any n / 4 + 1 of its parts,
    one is the same in the other, and taken in one order for all sets, one is
    among the first of both. A set that a larger one of the next band can equal
    is cut that way as well. ``magnitudes`` tells how common the shingles of each
    bucket are; it sets the order, so any values give complete results.
    """
    n = len(shingles)
    if not n:
        return shingles
    needed = n * (100 - SIMILARITY_PERCENT) // SIMILARITY_PERCENT + 1
    low, high = _band(n)
    commonness = magnitudes[_buckets(shingles)]
    keys = _part_keys(shingles, commonness, low, needed)
    if n * 100 // SIMILARITY_PERCENT >= high:
        keys = np.concatenate([keys, _part_keys(shingles, commonness, high, needed)])
    return keys


def _short_sketch(shingles: np.ndarray) -> np.ndarray:
    flips = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % SHORT_SKETCH_BITS, minlength=SHORT_SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _set_name(shingles: np.ndarray) -> int:
    """Equal sets have equal names; different ones don't, but for one chance in 2 ** 64."""
    return int(_mix(np.array([_mix(shingles ^ _BASE).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[np.ndarray]]]:
    """Rows' ids with their shingle sets, a bounded number of bytes at a time."""
    for batch in batches:
        ids, texts = batch.column(0), [text or b"" for text in batch.column(1).to_pylist()]
        low, size = 0, 0
        for high, text in enumerate([*texts, None]):
            if text is None or size and size + len(text) > BATCH_BYTES:
                yield ids[low:high], shingle_sets(texts[low:high])
                low, size = high, 0
            size += len(text or b"")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in arrays])])
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


_DESCRIPTION = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                          ("sketch", pa.list_(pa.int64())), ("bucket_counts", pa.list_(pa.int64()))])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, then one with the task's shingles counted by bucket."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for ids, sets in _sets_of(batches):
        np.add.at(counts, _buckets(np.concatenate(sets)), 1)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_name(s) for s in sets], pa.int64()),
             _lists([_short_sketch(s).view(np.uint64) for s in sets]), pa.nulls(len(ids), pa.list_(pa.int64()))],
            schema=_DESCRIPTION)
    if counts.any():
        nothing = [pa.nulls(1, field.type) for field in list(_DESCRIPTION)[:-1]]
        yield pa.RecordBatch.from_arrays([*nothing, _lists([counts])], schema=_DESCRIPTION)


def _bucket_magnitudes(described: DataFrame) -> np.ndarray:
    """The binary magnitude of each bucket's count over all texts: 2 ** COUNT_BITS small numbers."""
    totals = described.select(F.posexplode("bucket_counts").alias("bucket", "n")).filter("n > 0").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()
    magnitudes = np.zeros(1 << COUNT_BITS, np.uint8)
    magnitudes[totals["bucket"].to_numpy()] = np.log2(totals["n"].to_numpy()).astype(np.uint8)
    return magnitudes


def _key_emitter(magnitudes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task give their keys once
        for _, sets in _sets_of(batches):
            names, keys = [], []
            for shingles in sets:
                name = _set_name(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    names.append(name)
                    keys.append(join_keys(shingles, magnitudes))
            if names:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(np.array(names, np.int64), [len(k) for k in keys]))], ["key", "node"])
    return emit


def _emit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _sets_of(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([_set_name(s) for s in sets], pa.int64()), _lists(sets)], ["node", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("shingles_u"), batch.column("shingles_v")):
            a, b = left.values.to_numpy(), right.values.to_numpy()
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))


def _may_link(u: str, v: str) -> Column:
    """Sizes and short sketches allow a link of the sets described by the structs ``u`` and ``v``."""
    n_u, n_v = F.col(f"{u}.n_shingles"), F.col(f"{v}.n_shingles")
    # Written out word by word, since Spark compiles this but not functions over arrays
    apart = sum((F.bit_count(F.get(f"{u}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{v}.sketch", F.lit(i))))
                 for i in range(SHORT_SKETCH_BITS // 64)), F.lit(0))
    # 100 shared >= p all, where all + shared = n_u + n_v and all - shared is at least the sketches' distance
    return ((100 * F.least(n_u, n_v) >= SIMILARITY_PERCENT * F.greatest(n_u, n_v))
            & (apart * (100 + SIMILARITY_PERCENT) <= (100 - SIMILARITY_PERCENT) * (n_u + n_v)))


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) of ``pairs`` whose sets are similar enough."""
    described = F.struct("n_shingles", "sketch")
    near = (pairs.join(nodes.select(F.col("node").alias("u"), described.alias("of_u")), "u")
            .join(nodes.select(F.col("node").alias("v"), described.alias("of_v")), "v")
            .filter(_may_link("of_u", "of_v")).select("u", "v"))
    near = stored(near, "near_pairs")
    wanted = near.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    ids = nodes.join(wanted, "node").select("doc_id").distinct()
    sets = texts.join(ids, "doc_id", "left_semi").mapInArrow(_emit_sets, "node long, shingles array<long>")
    sets = stored(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "shingle_sets")
    both = (near.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("shingles_u")), "u")
            .join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("shingles_v")), "v"))
    return stored(both.mapInArrow(_verify, "u long, v long"), "similar_pairs")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are linked.

    Columns: doc_id; n_shingles; component_id, the smallest doc_id reachable by
    links, itself included. A null text, or one without words, is linked with
    nothing. Repeated rows each get a row. An empty table gives no rows.

    Copies are one node of the graph. In a group of texts with a common part,
    each is compared with the two before it and with the first. Where that leaves a group of over four in more than
    one component, all its pairs from different components are compared.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, node long, sketch array<long>, bucket_counts array<long>"),
        "shingle_counts")
    magnitudes = _bucket_magnitudes(described)
    described = described.filter("n_shingles is not null").drop("bucket_counts")
    nodes = stored(described.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "shingle_nodes")

    keys = texts.mapInArrow(_key_emitter(magnitudes), "key long, node long").repartition("key").dropDuplicates(["key", "node"])
    in_order = Window.partitionBy("key").orderBy("node")
    group = keys.select("key", "node", F.array(
        F.lag("node", 1).over(in_order), F.lag("node", 2).over(in_order), F.first("node").over(in_order)).alias("near"),
        (F.row_number().over(in_order) == 5).alias("is_large"))
    shared = stored(group.filter(F.get("near", F.lit(0)).isNotNull()).select(
        "key", F.col("node").alias("u"), F.explode(F.array_distinct(F.array_compact("near"))).alias("v"),
        "is_large").filter("u <> v"), "shared_parts")
    links = _verified(shared.select("u", "v").distinct(), nodes, texts)

    # Large groups that are still in several components
    roots = stored(components(links), "shingle_roots")
    large = shared.filter("is_large").select("key").distinct()
    members = shared.join(large, "key", "left_semi").select("key", F.explode(F.array("u", "v")).alias("node")).distinct()
    members = members.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    split = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    members = stored(members.join(split.select("key"), "key").join(nodes.select(
        "node", F.struct("n_shingles", "sketch").alias("set")), "node"), "split_groups")
    # Few bytes can mean many comparisons, so the number of tasks must not follow from the bytes
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = members.repartition(n_tasks, "key").alias("a").join(members.alias("b"), (
        F.expr("a.key = b.key and a.root < b.root") & _may_link("a.set", "b.set")))
    more = _verified(across.select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct(), nodes, texts)
    if not more.isEmpty():
        roots = stored(components(links.unionByName(more)), "shingle_roots")

    grouped = nodes.join(roots, "node").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    linked = roots.join(grouped, "root").select("node", "smallest")
    alone = nodes.select("node", F.col("doc_id").alias("copy_of"))
    return described.join(alone, "node", "left").join(linked, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "copy_of", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Rows that share a doc_id are one document and leave one row. Rows without a
    doc_id all stay, since nothing tells them apart.
    """
    first = similar_documents(docs).filter("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id is null"))

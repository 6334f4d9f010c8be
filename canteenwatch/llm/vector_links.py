"""Link near-duplicate vectors by cosine, over small-world graphs.

The vectors are spread over shards. Each shard is indexed by a hierarchical
navigable small-world graph, which is stored, and every vector is searched in
every shard, by as many tasks as the vectors need. Each shard audits its
searches against a full scan for some of its own vectors and widens the beam
until enough of their neighbours are found. What a search finds is verified by
cosine in double precision, and linked vectors are united.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.components import components
from canteenwatch.llm.tables import stored

MIN_COSINE = 0.95
# A shard holds at most about this many vectors, and there are at least MIN_SHARDS.
SHARD_VECTORS = 200_000
MIN_SHARDS = 6
# A task looks for about this many vectors in one shard.
SEARCHED_VECTORS = 25_000
# An index is written in pieces of this size.
PIECE_BYTES = 16 << 20
# Neighbours of a vector in each layer, twice as many in the lowest.
NEIGHBOURS = 12
BUILD_BEAM = 40
FIRST_BEAM = 24
# Searches of each kind that a shard audits, how many vectors it looks through for linked ones,
# and the share of a search's links to find on average.
AUDITED = 200
LOOKED_THROUGH = 2000
AUDIT_RECALL = 0.98
BLOCK = 1024
SCAN_BLOCK = 64
SLACK = 1e-4  # the graph reckons in single precision


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, searched many queries at a time."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        draw = np.random.default_rng(seed)
        level = np.minimum(-np.log(1 - draw.random(n)) / math.log(NEIGHBOURS), 8).astype(int)
        # In order of level, so that layer k holds the first sizes[k] vectors
        self.order = np.argsort(-level, kind="stable")
        self.vectors = self.vectors[self.order]
        level = level[self.order]
        self.layers = [np.full((int((level >= k).sum()), NEIGHBOURS * (1 if k else 2)), -1, np.int32)
                       for k in range(int(level[0]) + 1)]
        start = 0
        while start < n:  # blocks grow with the graph, so most of a new vector's neighbours are in it
            end = min(n, start + max(16, min(BLOCK, start // 4)))
            self._insert(start, end)
            start = end

    def _insert(self, start: int, end: int) -> None:
        new = np.arange(start, end)
        entry = np.zeros(len(new), np.int64)
        for k in range(len(self.layers) - 1, -1, -1):
            here = new[new < len(self.layers[k])]
            if start:
                found, cosines = self._search_layer(self.vectors[new], entry, k, BUILD_BEAM if len(here) else 1, start)
                entry = found[:, 0]
            if not len(here):
                continue
            m = len(here)
            block = self.vectors[here] @ self.vectors[here].T
            np.fill_diagonal(block, -np.inf)
            most = min(m, NEIGHBOURS + 1)
            inner = np.argpartition(-block, most - 1, axis=1)[:, :most]
            ids, scores = here[inner], np.take_along_axis(block, inner, 1)
            if start:
                ids, scores = np.hstack([found[:m], ids]), np.hstack([cosines[:m], scores])
            self._connect(k, here, ids, scores)

    def _connect(self, k: int, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Link ``nodes`` with diverse ones of their nearest, and those back with them."""
        layer = self.layers[k]
        layer[nodes] = self._choose(nodes, ids, scores, layer.shape[1])
        source = np.repeat(nodes, layer.shape[1])
        target = layer[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        count = np.minimum(count, 4 * layer.shape[1])
        back = np.full((len(touched), int(count.max(initial=0))), -1)
        rows = np.repeat(np.arange(len(touched)), count)
        column = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        back[rows, column] = source[np.repeat(first, count) + column]
        both = np.hstack([layer[touched], back])
        cosines = np.einsum("ij,ikj->ik", self.vectors[touched], self.vectors[both])
        layer[touched] = self._choose(touched, both, np.where(both < 0, -np.inf, cosines), layer.shape[1])

    def _choose(self, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of ``ids`` for each node: nearest first, those in new directions before the rest."""
        order = np.argsort(-scores, axis=1, kind="stable")[:, :3 * most]
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        usable = np.isfinite(scores) & (ids >= 0) & (ids != nodes[:, None])
        for j in range(1, ids.shape[1]):  # the same neighbour found twice
            usable[:, j] &= ~((ids[:, :j] == ids[:, j:j + 1]) & usable[:, :j]).any(axis=1)
        around = self.vectors[ids]
        between = around @ around.transpose(0, 2, 1)
        diverse = np.zeros_like(usable)
        for j in range(ids.shape[1]):
            hidden = (diverse[:, :j] & (between[:, j, :j] > scores[:, j:j + 1])).any(axis=1)
            diverse[:, j] = usable[:, j] & ~hidden
        rank = np.argsort(np.where(diverse, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        if chosen.shape[1] < most:
            chosen = np.hstack([chosen, np.full((len(chosen), most - chosen.shape[1]), -1)])
        return chosen

    def _search_layer(self, queries: np.ndarray, entry: np.ndarray, k: int, beam: int,
                      limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors reached from ``entry``: places and cosines, nearest first."""
        n, layer = len(queries), self.layers[k]
        rows = np.arange(n)
        ids = np.full((n, beam), -1, np.int64)
        scores = np.full((n, beam), -np.inf, np.float32)
        done = np.ones((n, beam), bool)
        ids[:, 0], done[:, 0] = entry, False
        scores[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entry])
        seen = np.zeros((n, min(limit, len(layer))), bool)
        seen[rows, entry] = True
        active = rows
        while len(active):
            best = np.where(done[active], -np.inf, scores[active]).argmax(axis=1)
            going = ~done[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            done[active, best] = True
            near = layer[ids[active, best]]
            fresh = (near >= 0) & (near < seen.shape[1])
            fresh &= ~seen[active[:, None], np.where(fresh, near, 0)]
            owner, column = np.nonzero(fresh)
            seen[active[owner], near[owner, column]] = True
            cosines = np.full(near.shape, -np.inf, np.float32)
            cosines[owner, column] = np.einsum("ij,ij->i", queries[active[owner]], self.vectors[near[owner, column]])
            all_scores = np.hstack([scores[active], cosines])
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[active] = np.take_along_axis(all_scores, order, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], near]), order, 1)
            done[active] = np.take_along_axis(np.hstack([done[active], ~fresh]), order, 1)
        return ids, scores

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the given vectors, -1 for none, and cosines of up to ``beam`` nearest, nearest first."""
        queries = queries.astype(np.float32)
        entry = np.zeros(len(queries), np.int64)
        for k in range(len(self.layers) - 1, 0, -1):
            entry = self._search_layer(queries, entry, k, 1, len(self.vectors))[0][:, 0]
        ids, scores = self._search_layer(queries, entry, 0, min(beam, len(self.vectors)), len(self.vectors))
        return np.where(np.isfinite(scores), self.order[ids], -1), scores

    def linked(self, queries: np.ndarray, beam: int, floor: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's number with the places of the vectors found at a cosine of ``floor`` or more.

        A beam filled with links may hide further ones. It is widened, and where
        a full scan is less work than a wider beam, all vectors are compared.
        """
        n, queries = len(self.vectors), queries.astype(np.float32)
        todo = np.arange(len(queries))
        while len(todo):
            found, cosines = self.search(queries[todo], beam)
            near = (cosines >= floor) & (found >= 0)
            full = near[:, -1] & (beam < n)
            for row in np.flatnonzero(~full & near.any(axis=1)):
                yield int(todo[row]), found[row, near[row]]
            todo, beam = todo[full], beam * 4
            if beam * beam > n:
                break
        for start in range(0, len(todo), SCAN_BLOCK):
            rows = todo[start:start + SCAN_BLOCK]
            for row, near in zip(rows, queries[rows] @ self.vectors.T >= floor):
                yield int(row), self.order[near]

    def recall(self, queries: np.ndarray, truth: np.ndarray, beam: int, floor: float) -> float:
        """The share of its true links that a search finds, averaged over the searches that have any."""
        wanted, found = truth.sum(axis=1), np.zeros(len(queries))
        for row, places in self.linked(queries, beam, floor):
            found[row] = truth[row, places].sum()
        return float((found[wanted > 0] / wanted[wanted > 0]).mean()) if wanted.any() else 1.0

    def audits(self, min_cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Searches with what a full scan finds for them, in given places.

        The first ask for vectors just similar enough to be linked with one of the
        shard's own, the hardest that must succeed; the second for own vectors
        that are linked with others.
        """
        n, place = len(self.vectors), np.argsort(self.order)
        draw = np.random.default_rng(9)
        drawn = draw.permutation(n)[:LOOKED_THROUGH]
        sample = self.vectors[drawn[:AUDITED]]
        aside = draw.normal(size=sample.shape).astype(np.float32)
        aside -= np.einsum("ij,ij->i", aside, sample)[:, None] * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        cosine = min_cosine + 0.1 * (1 - min_cosine)
        edge = (cosine * sample + math.sqrt(1 - cosine ** 2) * aside).astype(np.float32)
        own, links, missing = [], [], AUDITED
        for start in range(0, len(drawn), SCAN_BLOCK):
            rows = drawn[start:start + SCAN_BLOCK]
            near = self.vectors[rows] @ self.vectors.T >= min_cosine
            near[np.arange(len(rows)), rows] = False
            has_links = np.flatnonzero(near.any(axis=1))[:missing]
            own.append(self.vectors[rows[has_links]])
            links.append(near[has_links][:, place])
            missing -= len(has_links)
            if not missing:
                break
        return [(edge, (edge @ self.vectors.T >= min_cosine)[:, place]), (np.vstack(own), np.vstack(links))]

    def audited_beam(self, min_cosine: float) -> int:
        """The narrowest doubling of the first beam with which searches of both kinds find enough of their links."""
        audits, beam = self.audits(min_cosine), FIRST_BEAM
        while beam < len(self.vectors) and any(
                self.recall(queries, truth, beam, min_cosine - SLACK) < AUDIT_RECALL for queries, truth in audits):
            beam *= 2
        return beam


def _units(column: pa.Array) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no square of a huge or tiny number
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ShardIndex:
    """The vectors of one shard, their graph, and which of them are known to be linked."""

    def __init__(self, names: np.ndarray, copies: np.ndarray, units: np.ndarray, min_cosine: float):
        self.names, self.copies, self.units, self.min_cosine = names, copies, units, min_cosine
        self.graph = SmallWorld(units)
        self.beam = self.graph.audited_beam(min_cosine)
        self.joined = list(range(len(names)))

    def _root(self, place: int) -> int:
        while self.joined[place] != place:
            self.joined[place] = self.joined[self.joined[place]]
            place = self.joined[place]
        return place

    def linked(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's number with the places of all vectors linked with it."""
        for row, places in self.graph.linked(queries, self.beam, self.min_cosine - SLACK):
            yield row, places[self.units[places] @ queries[row] >= self.min_cosine]

    def answer(self, names: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """Rows (u, v, n_links): the links counted for each query, and links enough to connect all.

        A query is tied to one vector it is linked with, and that one to the others
        unless they are connected already, so a large group gives few rows.
        """
        rows = []
        for query, places in self.linked(queries):
            places = places[self.names[places] != names[query]].tolist()
            if not places:
                continue
            rows.append((names[query], self.names[places[0]], int(self.copies[places].sum())))
            for place in places[1:]:
                a, b = self._root(places[0]), self._root(place)
                if a != b:
                    self.joined[max(a, b)] = min(a, b)
                    rows.append((self.names[places[0]], self.names[place], 0))
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["u", "v", "n_links"])


def _parts_by(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut where ``column``, by which they are sorted, changes."""
    for batch in batches:
        values = batch.column(column).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high > low:
                yield int(values[low]), batch.slice(low, high - low)


def _index_shards(min_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For vectors sorted by shard: each shard's index, written out in pieces."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, parts in groupby(_parts_by(batches, "shard"), key=itemgetter(0)):
            own = [(part.column("node").to_numpy(), part.column("copies").to_numpy(), _units(part.column("embedding")))
                   for _, part in parts]
            written = memoryview(pickle.dumps(ShardIndex(*(np.concatenate(x) for x in zip(*own)), min_cosine), protocol=5))
            for piece, low in enumerate(range(0, len(written), PIECE_BYTES)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([piece], pa.int32()),
                     pa.array([bytes(written[low:low + PIECE_BYTES])], pa.binary())], ["shard", "piece", "content"])

    return index


def _search_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by search, with the pieces of the shard's index before the vectors to look for."""
    for _, parts in groupby(_parts_by(batches, "search"), key=itemgetter(0)):
        pieces, index = [], None
        for _, part in parts:
            is_piece = part.column("piece").is_valid()
            pieces += part.filter(is_piece).column("content").to_pylist()
            asked = part.filter(pc.invert(is_piece))
            if len(asked) and pieces:
                index, pieces = pickle.loads(b"".join(pieces)), []
            for low in range(0, len(asked) if index else 0, BLOCK):
                block = asked.slice(low, BLOCK)
                yield index.answer(block.column("node").to_numpy(), _units(block.column("embedding")))


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Find all links among the rows of ``vectors`` (vec_id, embedding).

    Columns: vec_id; n_links, the other rows it is linked with; component_id, the
    smallest vec_id reachable by links, itself included; kept, whether that is
    the row's own. A vector that is null, empty or zero, or holds a null or a
    number that is not finite, is linked with nothing. Only vectors of the same
    length are compared. Repeated rows count as copies, linked with each other.
    An empty table gives no rows.

    Copies are searched once. Equal vectors have equal names; different ones
    don't, but for one chance in 2 ** 64.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    named = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = stored(named.filter("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id")), "vectors")

    n_nodes = nodes.count()
    n_shards, n_parts = max(MIN_SHARDS, math.ceil(n_nodes / SHARD_VECTORS)), math.ceil(n_nodes / SEARCHED_VECTORS) or 1
    length = F.size("embedding")
    own_shard = (length * n_shards + F.pmod("node", F.lit(n_shards))).cast("int")
    indexes = stored(nodes.select(own_shard.alias("shard"), "node", "copies", "embedding")
                     .repartitionById(n_shards, F.pmod("shard", F.lit(n_shards)).cast("int")).sortWithinPartitions("shard")
                     .mapInArrow(_index_shards(min_cosine), "shard int, piece int, content binary"), "vector_indexes")

    # Every part of the vectors is searched in every shard, each time by a task with its own copy of the index
    search = F.col("shard").cast("long") * n_parts + F.col("part")
    pieces = indexes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))).select(
        search.alias("search"), "piece", "content", F.lit(None).cast("long").alias("node"),
        F.lit(None).cast(nodes.schema["embedding"].dataType).alias("embedding"))
    asked = nodes.select("node", "embedding", F.pmod(F.xxhash64("node"), F.lit(n_parts)).alias("part"), F.explode(
        F.sequence(length * n_shards, (length + 1) * n_shards - 1)).alias("shard")).select(
        search.alias("search"), F.lit(None).cast("int").alias("piece"), F.lit(None).cast("binary").alias("content"),
        "node", "embedding")
    n_searches = n_shards * n_parts
    found = stored(pieces.unionByName(asked).repartitionById(n_searches, F.pmod("search", F.lit(n_searches)).cast("int"))
                   .sortWithinPartitions("search", F.col("piece").asc_nulls_last())
                   .mapInArrow(_search_indexes, "u long, v long, n_links long"), "vector_links")

    counts = found.groupBy(F.col("u").alias("node")).agg(F.sum("n_links").alias("others"))
    roots = stored(components(found.select("u", "v")), "vector_roots")
    smallest = nodes.join(roots, "node").groupBy("root").agg(F.min("first_id").alias("smallest"))
    described = (nodes.select("node", "copies", "first_id").join(counts, "node", "left")
                 .join(roots.join(smallest, "root").select("node", "smallest"), "node", "left"))
    component = F.coalesce("smallest", "first_id", "vec_id")
    return named.select("vec_id", "node").join(described, "node", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))

import random
import re

import numpy as np
import pytest

from canteenwatch.llm import vector_links
from canteenwatch.llm.components import components
from canteenwatch.llm.shingle_join import COUNT_BITS, distinct_documents, join_keys, similar_documents
from canteenwatch.llm.vector_links import FIRST_BEAM, ShardIndex, SmallWorld, linked_vectors


def smallest_reachable(ids, pairs):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chain_star_and_loop(spark):
    pairs = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(51, 70)] + [(90, 90)]
    found = dict(map(tuple, components(spark.createDataFrame(pairs, "u long, v long")).collect()))
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 50 for i in range(50, 70)}}


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[ \t-\r]+", lowered) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_similar_documents_equal_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "one two", "One  two", "one two three"]
    passage = draw.choices(words, k=60)
    for _ in range(12):
        base = draw.choices(words, k=draw.choice((7, 30, 64, 120, 300)))
        for _ in range(draw.randint(1, 7)):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 60))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + draw.choices(words, k=40)))
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    sets = [shingles(text) for text in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = smallest_reachable(range(len(texts)), pairs)
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = sorted(map(tuple, similar_documents(docs).collect()))
    assert found == [(i, len(sets[i]), root[i]) for i in range(len(texts))]
    kept = sorted(row.doc_id for row in distinct_documents(docs).collect())
    assert kept == sorted(set(root.values()))


@pytest.mark.parametrize("size", [4, 5, 63, 64, 191, 192, 600])
def test_sets_at_the_threshold_share_a_key(size):
    draw = np.random.default_rng(size)
    for _ in range(50):
        large = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        small = np.sort(draw.permutation(large)[:-(-len(large) * 4 // 5)])
        magnitudes = draw.integers(0, 9, 1 << COUNT_BITS).astype(np.uint8)
        assert np.intersect1d(join_keys(large, magnitudes), join_keys(small, magnitudes)).size


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("searched", [vector_links.SEARCHED_VECTORS, 40])
def test_linked_vectors_equal_full_scan(spark, monkeypatch, searched):
    monkeypatch.setattr(vector_links, "SEARCHED_VECTORS", searched)  # 40 give several searches of each shard
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    vectors = [c + draw.normal(size=16) * s for c in centres for s in (0, 0.1, 0.2, 0.25)]
    vectors += [vectors[0]] * 3 + [vectors[5] * 1e-30]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    root = smallest_reachable(range(len(rows)), list(zip(*np.nonzero(near))))
    expected = [(i, int(near[i].sum()) - 1, int(root[i]), root[i] == i) for i in range(len(rows))]
    expected += [(1000 + i, 0, 1000 + i, True) for i in range(len(odd))]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, linked_vectors(table).collect())) == expected


def hot_group_and_pairs():
    """A third of the vectors in one tight group, the others in pairs."""
    draw = np.random.default_rng(1)
    pairs = draw.normal(size=(1000, 64))
    vectors = np.vstack([draw.normal(size=64) + 0.03 * draw.normal(size=(1000, 64)), pairs,
                         pairs + 0.25 * draw.normal(size=pairs.shape)])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_shard_with_a_hot_group_finds_the_links_of_a_full_scan():
    units = hot_group_and_pairs()
    index = ShardIndex(np.arange(len(units)), np.ones(len(units), int), units, 0.95)
    truth = units @ units.T >= 0.95
    found = np.zeros(len(units))
    for query, places in index.linked(units):
        found[query] = truth[query, places].sum() / truth[query].sum()
    assert (found[:1000] == 1).all() and found[1000:].mean() >= 0.98


def test_a_hot_group_does_not_hide_missed_links(monkeypatch):
    units = hot_group_and_pairs()
    graph, search = SmallWorld(units), SmallWorld.search

    def forgetful(self, queries, beam):
        """Narrow searches find nothing for every tenth vector outside the hot group."""
        found, cosines = search(self, queries, beam)
        lost = (np.arange(len(queries)) % 10 == 0) & (found[:, 0] >= 1000) & (beam == FIRST_BEAM)
        return np.where(lost[:, None], -1, found), np.where(lost[:, None], -np.inf, cosines)

    monkeypatch.setattr(SmallWorld, "search", forgetful)
    assert graph.audited_beam(0.95) > FIRST_BEAM

"""Group the spelling variants of a corpus's words.

The words that may differ by one letter are found with finite-state machines:
the minimised acceptor of the vocabulary is composed with a transducer that
makes exactly one edit, and with the acceptor again; each accepted pair of paths
is a pair of words. Two words one edit apart share the first or the last half
of the shorter one's letters. The state reached after that half is where a
partition of the composition starts, so each task holds only words that agree on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.tables import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTER = "[A-Za-zÀ-ÿ]"


class Acceptor:
    """The smallest acyclic machine that accepts ``words``: sorted, distinct and equally long.

    ``arcs[state]`` maps a letter to the next state and to how many words under
    this state come before those of the letter; their sum along a path numbers the word.
    State 0 ends every word.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]
        self.size = [1]
        known: dict[tuple, int] = {(): 0}
        path: list[list[tuple[str, int]]] = [[]]  # arcs of the states along the last word
        last = ""
        for word in [*words, None]:
            same = 0
            if word is not None:
                while same < len(last) and word[same] == last[same]:
                    same += 1
            while len(path) > same + 1:
                arcs = tuple(path.pop())
                if arcs not in known:
                    known[arcs] = self._add(arcs)
                path[-1].append((last[len(path) - 1], known[arcs]))
            if word is not None:
                path += [[] for _ in word[same:]]
                last = word
        self.start = self._add(path[0])

    def _add(self, arcs: Iterable[tuple[str, int]]) -> int:
        before, numbered = 0, {}
        for letter, state in arcs:
            numbered[letter] = state, before
            before += self.size[state]
        self.arcs.append(numbered)
        self.size.append(before)
        return len(self.arcs) - 1


def replaced(words: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of every two words that differ in exactly one letter, each pair once."""
    arcs = words.arcs
    before, after = [(words.start, 0)], []
    while before:
        state, number = before.pop()
        leaving = [(following, number + skipped) for following, skipped in arcs[state].values()]
        before += leaving
        after += [(*one, *other) for i, one in enumerate(leaving) for other in leaving[:i]]
    yield from _equal_ends(words, words, after)


def inserted(shorter: Acceptor, longer: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of every word of ``shorter`` and word of ``longer`` that has one letter more, each pair once.

    A letter can be inserted anywhere in a run of itself; only the run's end counts.
    """
    before, after = [(shorter.start, 0, longer.start, 0)], []
    while before:
        short, i, long, j = before.pop()
        here, there = shorter.arcs[short], longer.arcs[long]
        for letter, (long_next, skipped) in there.items():
            if letter in here:
                before.append((here[letter][0], i + here[letter][1], long_next, j + skipped))
            if not here:
                after.append((short, i, long_next, j + skipped))
            beyond = longer.arcs[long_next]
            for following in here.keys() & beyond.keys():
                if following != letter:
                    after.append((here[following][0], i + here[following][1],
                                  beyond[following][0], j + skipped + beyond[following][1]))
    yield from _equal_ends(shorter, longer, after)


def _equal_ends(one: Acceptor, other: Acceptor, pairs: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Follow equal letters from every pair of states to the ends of the words."""
    while pairs:
        state, i, state_other, j = pairs.pop()
        if one is other and state == state_other:  # minimised: the same state accepts the same ends
            yield from ((i + k, j + k) for k in range(one.size[state]))
            continue
        here, there = one.arcs[state], other.arcs[state_other]
        if not here and not there:
            yield i, j
        for letter in here.keys() & there.keys():
            pairs.append((here[letter][0], i + here[letter][1], there[letter][0], j + there[letter][1]))


def corpus_words(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """``doc_id, word``: every word of the texts with enough letters, in as many rows as it occurs.

    Words are runs of Latin letters, with A to Z in lower case. Null and empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_letters},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    lower = F.translate("word", CAPITALS, CAPITALS.lower())
    return words.select("doc_id", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")).alias("word"))


def frequent_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: how often each word occurs, where it has enough letters and occurrences."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


_NEAR = "word string, n_near long, form_n long, form string"


def _near_in_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose each partition's acceptors; rows come sorted by partition."""
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple] = []
    for (letters, backward, shared), group in groupby(rows(), key=lambda row: row[:3]):
        turn, skip = (-1 if backward else 1), len(shared)
        # What follows the shared half, in the order in which the acceptors number the words.
        short, long = [], []
        for *_, word, n in group:
            (short if len(word) == letters else long).append((word[::turn][skip:], word, n))
        if not short or len(short) + len(long) < 2:
            continue
        short.sort()
        long.sort()
        acceptor = Acceptor([row[0] for row in short])
        pairs = [(short[i], short[j]) for i, j in replaced(acceptor)]
        if long:
            pairs += [(short[i], long[j]) for i, j in inserted(acceptor, Acceptor([row[0] for row in long]))]
        best: dict[str, list] = {}
        for (_, one, n_one), (_, other, n_other) in pairs:
            if backward and one[:skip] == other[:skip]:
                continue  # found from the start of the words
            for word, key in ((one, (-n_other, other)), (other, (-n_one, one))):
                entry = best.get(word)
                if entry is None:
                    best[word] = [1, key]
                else:
                    entry[0] += 1
                    if key < entry[1]:
                        entry[1] = key
        found += [(word, n, -key[0], key[1]) for word, (n, key) in best.items()]
        if len(found) >= 10_000:
            yield _near_batch(found)
            found = []
    if found:
        yield _near_batch(found)


def _near_batch(found: list[tuple]) -> pa.RecordBatch:
    word, n_near, form_n, form = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n_near, pa.int64()), pa.array(form_n, pa.int64()),
                                       pa.array(form)], ["word", "n_near", "form_n", "form"])


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form``: how many words are one edit away, and the most frequent of them.

    ``counts`` holds each word once, with two letters or more. Ties go to the first
    in code-point order. Words without a near word have no row.
    """
    letters = F.length("word")
    placed = counts.select("word", "n", F.explode(F.array(letters, letters - 1)).alias("letters")).select(
        "letters", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"), "word", "n")
    half = F.floor(F.col("letters") / 2).cast("int")
    shared = F.when(F.col("backward"), F.right("word", half)).otherwise(F.left("word", half))
    keys = ["letters", "backward", "shared"]
    rows = placed.select("letters", "backward", shared.alias("shared"), "word", "n")
    near = rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near_in_partitions, _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.form").alias("form"))


def spelling_variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """Every word with the form that it is a variant of.

    ``word, form, root, n, n_near, form_n``. The form is the most frequent word one
    edit away, if it occurs at least ``times`` as often; otherwise form and form_n
    are null. The root is the last word on the way from form to form, or the word
    itself. No words give no rows.
    """
    if times <= 1:
        raise ValueError("a form must occur more often than its variants")
    joined = counts.join(near_words(counts), "word", "left")
    variant = F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))
    words = stored(joined.select(
        "word", F.when(variant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, F.col("form_n")).alias("form_n")), "spelling_forms")
    # Counts grow from form to form, so the way ends; each turn doubles the steps taken.
    steps = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling_roots")
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return words.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

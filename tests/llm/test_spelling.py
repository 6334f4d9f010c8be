"""Spelling variants against a comparison of all words."""

import random

import pytest

from canteenwatch.llm import spelling


def one_edit(one, other):
    one, other = sorted((one, other), key=len)
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(other) == len(one) + 1 and any(other[:i] + other[i + 1:] == one for i in range(len(other)))


def expected(counts):
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_comparison_of_all_words(spark):
    pick = random.Random(2)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(5, 7))): pick.randint(3, 60) for _ in range(250)}
    counts |= {"x" * 4000: 3, "x" * 4001: 9, "lonely": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling.spelling_variants(words).collect()} == expected(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, STRASSE! Ärger ärger ab"), (2, None), (3, ""), (4, "strasse-strasse")],
                                 "doc_id long, text string")
    found = spelling.frequent_words(spelling.corpus_words(docs), least_count=1).collect()
    assert {tuple(row) for row in found} == {("straße", 1), ("strasse", 3), ("Ärger", 1), ("ärger", 1)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string, n long"), times=1)

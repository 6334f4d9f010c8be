"""Removal of repeated passages against a search of every string of every text."""

import random
from collections import Counter

import numpy as np
import pytest

from canteenwatch.llm import passages

LENGTH = 60


def expected(texts, length):
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    rows = []
    for number, text in enumerate(data):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(here and not before for here, before in zip(gone, [False, *gone]))
        rows.append((number, len(text), sum(gone), spans, bytes(c for c, x in zip(text, gone) if not x)))
    return rows


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    shared = ["".join(pick.choice("abcdé ") for _ in range(pick.randint(20, 120))) for _ in range(10)]
    mixed = ["".join(pick.choice(shared) + pick.choice(["", "x", "yz"]) for _ in range(pick.randint(0, 6)))
             for _ in range(80)]
    return [*mixed, None, "", "a" * 1000, "ab" * 200, "z" * (LENGTH - 1), "q" * LENGTH, "q" * LENGTH]


@pytest.mark.parametrize("bucket", [4_000, 2])  # sorted in buckets, and spread by content
def test_removes_what_stands_twice(spark, monkeypatch, texts, bucket):
    monkeypatch.setattr(passages, "BUCKET_STRETCHES", bucket)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, mark int")
    found = passages.without_repeated_passages(docs.repartition(3), LENGTH).collect()
    assert sorted((*row[:4], bytes(row[4])) for row in found) == expected(texts, LENGTH)


def test_ids_that_repeat_or_lack(spark):
    one, other = "first " * 3 + "x" * 70, "".join(chr(97 + i % 23) for i in range(90))
    docs = spark.createDataFrame([(1, one), (1, other), (None, "y" + other), (None, None)], "doc_id long, text string")
    found = passages.without_repeated_passages(docs, LENGTH).collect()
    kept = Counter((row.doc_id, bytes(row.kept)) for row in found)
    assert kept == Counter([(1, expected([one], LENGTH)[0][4]), (1, b""), (None, b"y"), (None, b"")])


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_collisions_do_not_change_the_result(monkeypatch):
    monkeypatch.setattr(passages, "_CODES", np.ones(256, np.uint64))  # all strings of one length now collide
    data = np.frombuffer(b"abcabdabcabe", np.uint8)
    starts = np.arange(len(data) - 2)
    found = passages.repeated_starts(data, starts, np.zeros(len(starts), int), 3)
    strings = [data[i:i + 3].tobytes() for i in starts]
    assert found.tolist() == [strings.count(string) > 1 for string in strings]

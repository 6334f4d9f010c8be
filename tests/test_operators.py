"""Operators against brute-force Python over small made-up rows, odd rows included."""

import json
import random

from pyspark.sql import functions as F

from canteenwatch.operators.board import collect_board
from canteenwatch.operators.counting import distinct_counts
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.operators.lookup import label_codes


def test_latest_by_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 3), rnd.choice([None, 1, 2]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, p int, payload int")
    got = {r["k"]: r["payload"] for r in latest_by_key(df, ["k"], ["t", "p", "payload"], ["payload"]).collect()}
    want = {}
    for k, t, p, payload in rows:
        key = (t, -1 if p is None else p, payload)
        if k not in want or key > want[k][0]:
            want[k] = (key, payload)
    assert got == {k: v[1] for k, v in want.items()}


def test_distinct_counts_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["d1", "d2"]), rnd.choice(["x", "y", "z", None]), rnd.random() < 0.3) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, item string, ok boolean")
    got = {r["g"]: (r["n"], r["good"]) for r in distinct_counts(df, ["g"], "item", "n", {"good": F.col("ok")}).collect()}
    for g in ("d1", "d2"):
        items = {i for gg, i, _ in rows if gg == g and i is not None}
        good = {i for gg, i, ok in rows if gg == g and i is not None and ok}
        assert got[g] == (len(items), len(good))


def test_board_is_one_sorted_array_per_day(spark):
    rnd = random.Random(11)
    ids = [f"{rnd.randrange(16**4):04x}" for _ in range(120)] + ["a", "ab", "b"]
    rows = [("2025-04-01" if i % 3 else "2025-04-02", s, i if i % 5 else None) for i, s in enumerate(dict.fromkeys(ids))]
    df = spark.createDataFrame(rows, "day string, id string, n int")
    boards = {r["day"]: r for r in collect_board(df, "day", "id", {"id": F.col("id"), "n": F.col("n")}).collect()}
    for day in ("2025-04-01", "2025-04-02"):
        want = sorted(({"id": s, "n": n} for d, s, n in rows if d == day), key=lambda o: o["id"])
        assert json.loads(boards[day]["board"]) == want
        assert boards[day]["schools"] == len(want)


def test_label_codes(spark):
    dictionary = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "Bb")], "id string, title string")
    rows = spark.createDataFrame([("1", ["b", "a", "x"]), ("2", []), ("3", None), (None, ["a"])],
                                 "rid string, codes array<string>")
    got = {r["rid"]: r["labels"] for r in label_codes(rows, "rid", "codes", dictionary, "id", "title", "labels").collect()}
    assert got == {"1": ["Bb", "A", "x"], "2": [], "3": None, None: ["A"]}

"""Current-state fold of a change log against replaying the records one by one in Python."""

import json
import random

from canteenwatch.plans import state


def made_up_log(seed: int):
    """Random change records for a few made-up delivery ids: inserts, updates, snapshot reads,
    deletes, tombstones, damaged values and repeated deliveries of the same record."""
    rnd = random.Random(seed)
    rows, offset = [], {0: 0, 1: 0}
    for _ in range(80):
        key_id = rnd.choice(["d1", "d2", "d3", "d4"])
        partition = 0 if key_id in ("d1", "d2") else 1
        offset[partition] += 1
        kind = rnd.choice(["c", "u", "u", "r", "d", "tomb", "bad"])
        row = {"id": key_id, "catering_id": rnd.choice(["k1", "k2"]), "status": rnd.choice([1, 2, "3"]),
               "accept_time": None, "create_time": "2025-04-01 08:00:00"}
        if kind == "tomb":
            value = None
        elif kind == "bad":
            value = '{"before":null,"after":{"id":"' + key_id + '"'
        elif kind == "d":
            value = json.dumps({"before": row, "after": None, "op": "d"})
        else:
            value = json.dumps({"before": None, "after": row, "op": kind})
        record = (json.dumps({"id": key_id}), value, partition, offset[partition])
        rows.append(record)
        if rnd.random() < 0.2:
            rows.append(record)
    return rows


def replay(rows):
    current = {}
    for key, value, partition, offset in sorted(set(rows), key=lambda r: (r[2], r[3])):
        key_id = json.loads(key)["id"]
        if value is None:
            current.pop(key_id, None)
            continue
        try:
            event = json.loads(value)
        except ValueError:
            continue
        if event["op"] in ("c", "u", "r") and event["after"] is not None:
            after = event["after"]
            current[after["id"]] = (after["id"], after["catering_id"], str(after["status"]), offset)
        elif event["op"] == "d":
            current.pop(key_id, None)
    return sorted(current.values())


def test_fold_matches_replay(spark):
    import datetime as dt
    for seed in range(3):
        rows = made_up_log(seed)
        df = spark.createDataFrame([(k, v, p, o, dt.datetime(2025, 4, 1)) for k, v, p, o in rows],
                                   "key string, value string, partition int, offset bigint, timestamp timestamp")
        got = sorted(tuple(r) for r in state.delivery_state(df).select("id", "catering_id", "status", "last_offset").collect())
        assert got == replay(rows), seed

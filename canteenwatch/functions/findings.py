"""Decoding of the abnormal-check findings into inspector-facing text.

Findings arrive as JSON objects inside text fields; only their keys matter.
Keys are sorted (code point order) before labelling, so the text does not
depend on the order the device wrote them in.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from canteenwatch.config import BACK_PREFIX, HAND_FINDING_LABELS, PALM_PREFIX


def finding_keys(json_text: Column) -> Column:
    """Sorted distinct keys of a JSON object held as text; null when not an object."""
    return F.array_sort(F.array_distinct(F.json_object_keys(json_text)))


def hand_label_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in HAND_FINDING_LABELS.items()))


def labels(keys: Column, label_map: Column) -> Column:
    """Label of each key; a key missing from the map stays as itself."""
    return F.transform(keys, lambda k: F.coalesce(F.try_element_at(label_map, k), k))


def hand_side(json_text: Column, prefix: str) -> Column:
    """One side's text: prefix plus concatenated labels, or '' with no keys."""
    keys = finding_keys(json_text)
    text = F.concat(F.lit(prefix), F.array_join(labels(keys, hand_label_map()), ""))
    return F.when(F.coalesce(F.size(keys), F.lit(0)) > 0, text).otherwise(F.lit(""))


def hand_info(palm_json: Column, back_json: Column) -> Column:
    """Palm text, one space, back text (two empty sides give a single space)."""
    return F.concat(hand_side(palm_json, PALM_PREFIX), F.lit(" "), hand_side(back_json, BACK_PREFIX))


def hand_labels(palm_json: Column, back_json: Column) -> Column:
    """All hand-finding labels of a check, both sides, without prefixes."""
    both = F.concat(F.coalesce(finding_keys(palm_json), F.array()),
                    F.coalesce(finding_keys(back_json), F.array()))
    return labels(both, hand_label_map())


def symptom_text(symptom_labels: Column) -> Column:
    """Every label followed by one space; '' for no labels."""
    return F.coalesce(F.array_join(F.transform(symptom_labels, lambda s: F.concat(s, F.lit(" "))), ""),
                      F.lit(""))


def photo_pair(palm: Column, back: Column) -> Column:
    """Two photo references joined by '|', a null side read as ''."""
    return F.concat(F.coalesce(palm, F.lit("")), F.lit("|"), F.coalesce(back, F.lit("")))

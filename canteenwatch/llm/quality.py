"""Document quality rules kept as a ledger of failure bits.

Every rule is judged once per document. The ledger keeps one bit per failed
rule beside the measurements the rules were judged on, so a new policy (a
choice of rules) or a what-if report costs a scan of two narrow columns
instead of another pass over the texts.

Everything here is built from DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.text import WORD_CLASS, words

# A passage counts as repeated from this many words on.
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: SQL over the measurement columns."""

    name: str
    fails_when: str


# The position of a rule is its bit in the ledger, so new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 30 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines"),
    Rule("word_length", "word_chars > 25 * n_words"),
)

# Rules in force under each version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(rule.name for rule in RULES),
}
BASE_POLICY = "base"
CURRENT_POLICY = "v1"


def _with_repeat_words(windowed: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by ``windows`` that occur at least twice.

    Sorting (hash, position) puts equal windows side by side; the positions of
    those with an equal neighbour, in order, each cover up to the next one.
    Each step is a column of its own, so that it is computed once.
    """
    has_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    no_row = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    neighbours = F.arrays_zip(F.col("placed").alias("row"), F.concat(no_row, "placed").alias("before"),
                              F.slice("placed", 2, F.size("placed")).alias("after"))
    repeated = F.filter(neighbours, lambda z: (z["row"]["h"] == z["before"]["h"]) | (z["row"]["h"] == z["after"]["h"]))
    steps = F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda start, following: F.coalesce(
        F.least(F.lit(REPEAT_WINDOW), following - start), F.lit(REPEAT_WINDOW)))
    return (windowed.withColumn("placed", F.when(has_repeat, placed)).drop("windows")
            .withColumn("starts", F.sort_array(F.transform(repeated, lambda z: z["row"]["i"]))).drop("placed")
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0))))


def measure(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """Column ``carried`` and the measurements the rules use, one row per row of ``docs``.

    A null text counts as empty: every measurement is 0. Repeated rows are each
    measured. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CLASS))
    split = docs.select(carried, words(text).alias("words"), lines.alias("lines"),
                        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("n_symbols"))
    counted = split.select(
        carried, "n_symbols", F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"))
    # Word i with the words after it. The last windows run past the end and hold
    # fewer words, so they equal no other.
    following = [F.slice("words", start, F.size("words")) for start in range(2, REPEAT_WINDOW + 1)]
    windowed = counted.withColumns({
        "n_words": F.size("words"),
        "windows": F.transform(F.arrays_zip("words", *following), lambda window: F.xxhash64(window))})
    return _with_repeat_words(windowed).select(carried, *[F.col(name).cast("long").alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")])


def judge(measured: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """The ledger: ``measured`` with ``failures``, bit i set where rule i fails."""
    bits = F.lit(0).cast("long")
    for position, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails_when), F.lit(1 << position)).otherwise(0).cast("long"))
    return measured.withColumn("failures", bits)


def policy_mask(policy: Iterable[str], rules: Iterable[Rule] = RULES) -> int:
    """The bits of the rules named by ``policy``."""
    places = {rule.name: position for position, rule in enumerate(rules)}
    return sum(1 << places[name] for name in policy)


def passes(policy: Iterable[str], rules: Iterable[Rule] = RULES) -> Column:
    """Whether a row of the ledger passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Iterable[str]] = POLICIES,
              rules: Iterable[Rule] = RULES) -> DataFrame:
    """What each rule of each policy does: documents it fails, and those only it fails.

    The ledger is first reduced to one row per set of failure bits, of which
    there are at most 2 ** rules, so the report costs the same for every policy.
    Columns: policy, rule, n_failed, n_failed_alone.
    """
    rules = tuple(rules)
    known = [(policy, name, policy_mask([name], rules), policy_mask(names, rules))
             for policy, names in policies.items() for name in names]
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    choices = F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(name).alias("rule"),
                                 F.lit(bit).cast("long").alias("bit"), F.lit(mask).cast("long").alias("mask"))
                        for policy, name, bit, mask in known])
    each = patterns.select("failures", "n", F.inline(choices))
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    return each.groupBy("policy", "rule").agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failed_alone"))


def document_quality(docs: DataFrame) -> DataFrame:
    """The ledger of ``docs`` with the verdicts of the base and the current policy."""
    return judge(measure(docs)).withColumns({
        "base_failed": ~passes(POLICIES[BASE_POLICY]), "kept": passes(POLICIES[CURRENT_POLICY])})


def acceptable_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the current policy, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    # The partition number ties the filter to the finished ledger. Without it, the
    # optimizer moves the filter to the scan and repeats every measurement for each use.
    ledger = judge(measure(rows, "row")).withColumn("part", F.spark_partition_id())
    return ledger.filter(passes(POLICIES[CURRENT_POLICY]) & (F.col("part") >= 0)).select("row.*")

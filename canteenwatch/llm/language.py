"""Identify the language of a text with character language models.

Every language has an interpolated Kneser-Ney model of four-character
sequences, kept as sorted arrays. A text gets the language whose model encodes
it in the fewest bits per character; it is rejected where even that takes more
than nearly all texts the language is known from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
# Documents per language the models are counted from, about; all where there are fewer.
SAMPLE_DOCS = 3000
# Documents a language needs before some are set aside for its limit.
MIN_LIMIT_DOCS = 200
# Share of known texts that the limit of a language accepts.
ACCEPTED_SHARE = 0.999
UNDETERMINED = "und"
# Characters judged at a time, to bound the memory of a task.
BATCH_CHARS = 1_000_000


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never learned from. A null id is in neither part."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2


_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.array([chr(code).isalpha() for code in range(0x110000)])
    return _letters[codes]


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All four-character sequences of ``texts``, the text of each, and which texts have a letter.

    Texts are in lower case with a space for every run of other characters.
    Four characters of 16 bits make one number; rarer characters share a code.
    """
    lowered = ["\x01\x01\x01" + text.lower() + " " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    letter = _is_letter(codes)
    kept = letter | (codes == 1) | np.concatenate([[False], letter[:-1]])
    has_letter = np.bincount(owner[letter], minlength=len(texts)) > 0
    owner, letter = owner[kept], letter[kept]
    chars = np.where(letter, np.minimum(codes[kept], 0xFFFF), 32).astype(np.uint64)
    joined = chars[3:] | chars[2:-1] << np.uint64(16) | chars[1:-2] << np.uint64(32) | chars[:-3] << np.uint64(48)
    inside = owner[3:] == owner[:-3]
    return joined[inside], owner[3:][inside], has_letter


@dataclass
class _Order:
    """One order of a model: sorted sequences and contexts with what interpolation needs."""

    keys: np.ndarray
    discounted: np.ndarray  # probability mass of each sequence itself
    contexts: np.ndarray
    passed_on: np.ndarray  # mass each context leaves to the next shorter order


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], missing)


class CharacterModel:
    """Interpolated Kneser-Ney probabilities from counts of four-character sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order].astype(np.uint64), counts[order].astype(np.float64)
        self.orders = []
        for length in range(ORDER, 0, -1):
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            contexts, place, types = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(place, counts)
            self.orders.append(_Order(keys, (counts - discount) / total[place], contexts, discount * types / total))
            if length > 1:  # shorter orders count the different characters seen before a sequence
                keys, counts = np.unique(keys & np.uint64((1 << 16 * (length - 1)) - 1), return_counts=True)
                counts = counts.astype(np.float64)
        self.floor = 1 / (len(self.orders[-1].keys) + 1)

    def bits(self, wanted: np.ndarray) -> np.ndarray:
        """Bits the model needs for the last character of each sequence after the others."""
        probability = np.full(len(wanted), self.floor)
        for length, order in enumerate(reversed(self.orders), 1):
            part = wanted & np.uint64((1 << 16 * length) - 1)
            probability = (_find(order.keys, part, order.discounted, 0.0)
                           + _find(order.contexts, part >> np.uint64(16), order.passed_on, 1.0) * probability)
        return -np.log2(probability)


@dataclass
class LanguageModels:
    """The models by language, and the most bits per character each accepts."""

    models: dict[str, CharacterModel]
    limits: dict[str, float]

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character, a row per text and a column per language; and which texts have a letter."""
        sequences, owner, has_letter = grams(texts)
        different, place = np.unique(sequences, return_inverse=True)
        length = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        bits = [np.bincount(owner, model.bits(different)[place], len(texts)) / length
                for model in self.models.values()]
        return np.stack(bits, axis=1), has_letter


def _chunks(texts: list[str]) -> Iterator[slice]:
    low, size = 0, 0
    for high, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield slice(low, high)
            low, size = high, 0
        size += len(text)
    yield slice(low, len(texts))


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Learn from rows of ``docs`` with a text and a lang, leaving out those held out.

    Counts come from about ``sample_docs`` documents per language, chosen by a
    hash of their id; a tenth of them sets the limits of rejection instead. A
    language with fewer than ``MIN_LIMIT_DOCS`` documents needs them all to be
    counted, and so has no limit.
    Only the counts reach the driver: as many rows as the sample has different
    sequences.
    """
    known = docs.filter(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # One row per language, each of which gets a model on the driver anyway; a
    # shuffle would bring all texts of a language to one task.
    sample = known.join(F.broadcast(sizes), "lang").filter(draw * F.col("n") < sample_docs).select(
        "lang", "text", ((F.col("n") >= MIN_LIMIT_DOCS)
                         & (F.pmod(F.xxhash64("doc_id", F.lit("limit")), F.lit(10)) == 0)).alias("for_limit"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                for part in _chunks(texts):
                    keys, counts = np.unique(grams(texts[part])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": counts})

    counts = (sample.filter("not for_limit").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = {lang: CharacterModel(rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy())
              for lang, rows in sorted(counts.groupby("lang"), key=lambda item: item[0])}
    learned = LanguageModels(models, {})
    names = list(models)

    def own_entropy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _chunks(batch["text"].tolist()):
                rows = batch.iloc[part]
                rows = rows[rows["lang"].isin(names)]
                if len(rows):
                    bits, has_letter = learned.cross_entropies(rows["text"].tolist())
                    own = bits[np.arange(len(rows)), [names.index(lang) for lang in rows["lang"]]]
                    yield pd.DataFrame({"lang": rows["lang"], "bits": own})[has_letter]

    limits = (sample.filter("for_limit").mapInPandas(own_entropy, "lang string, bits double")
              .groupBy("lang").agg(F.percentile_approx("bits", ACCEPTED_SHARE).alias("bits")).collect()) if names else []
    learned.limits = {row["lang"]: row["bits"] for row in limits}
    return learned


def identify_languages(docs: DataFrame, learned: LanguageModels) -> DataFrame:
    """Judge the whole text of every row of ``docs``, repeated rows included.

    Columns: doc_id; held_out; lang_pred, a learned language, or ``und`` where
    the text is null or has no letter; score, the share of the best language
    when each counts by its bits per character, 0 for ``und``; rejected, whether the text is
    unlike what the language is known from. Ties go to the first by name. An
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)  # bounded by the training sample

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.models, UNDETERMINED], dtype=object)
        limits = np.array([known.limits.get(name, np.inf) for name in names])
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            for part in _chunks(texts):
                n = len(texts[part])
                best, score, rejected = np.full(n, len(names) - 1), np.zeros(n), np.ones(n, bool)
                if known.models and n:
                    bits, has_letter = known.cross_entropies(texts[part])
                    chosen = bits.argmin(axis=1)
                    least = bits[np.arange(n), chosen]
                    share = 1 / np.exp2(-4 * (bits - least[:, None])).sum(axis=1)
                    best = np.where(has_letter, chosen, best)
                    score = np.where(has_letter, share, 0.0)
                    rejected = ~has_letter | (least > limits[chosen])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "held_out": batch["held_out"].iloc[part],
                                    "lang_pred": names[best], "score": score, "rejected": rejected})

    # Ids travel as text: pandas would round large ones next to a null.
    rows = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
    judged = rows.mapInPandas(judge, "doc_id string, held_out boolean, lang_pred string, score double, rejected boolean")
    return judged.withColumn("doc_id", F.col("doc_id").cast("long"))

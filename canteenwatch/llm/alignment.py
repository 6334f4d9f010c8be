"""Align the tokens that two tokenizers make of the same texts.

Both token sequences of a text are merged by the byte at which their tokens end.
One state vector holds a pointer into each sequence for every text of a batch,
and each step moves them all: the token that ends first is passed, and where
both end together the text is cut and the two tokens are linked.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.batches import Numbered, list_bounds, parts, pick_lists

# How the byte-level tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = "▁"
WORD = re.compile(" +[^ ]*")
# Bytes of text that one pointer pair walks through at most, so that no long text holds up its batch.
LANE_BYTES = 1024


def _byte_letters() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteTokenizer:
    """Byte-pair merges in the order of their token numbers, read from a ``tokenizer.json`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        special = {token["content"] for token in content["added_tokens"]}
        model = content["model"]
        self.ranks = {bytes(letters[c] for c in token): number
                      for token, number in model["vocab"].items() if token not in special}
        merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        numbers = [model["vocab"][token] for token in merged]
        if numbers != sorted(numbers):
            raise ValueError("the merges are not in the order of their tokens")
        tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, number in self.ranks.items():
            tokens[number] = token
        self.tokens = tokens
        self._model = None

    def __getstate__(self):
        return self.__dict__ | {"_model": None}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts one after another, each text after a space, and the bounds of the texts."""
        if self._model is None:
            import tiktoken

            self._model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        found = [self._model.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]
        return np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32), list_bounds(_sizes(found))


def _sizes(lists: list) -> np.ndarray:
    return np.array([len(x) for x in lists], np.int64)


class PieceModel:
    """A SentencePiece model, which puts a space before every text itself.

    No piece reaches from a word into the space after it, so every word is encoded
    once, with the spaces before it, and remembered.
    """
    REMEMBERED = 200_000  # words, and ten times as many tokens

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            self.content = file.read()
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("a piece may hold spaces only at its start")
        self.tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(MARKER, " ").encode()
                       for i, piece in enumerate(pieces)]
        self._model = None

    def __getstate__(self):
        return {"content": self.content, "tokens": self.tokens, "_model": None}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts one after another, and the bounds of the texts."""
        if self._model is None:
            import sentencepiece

            self._model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            self._words = None
        if self._words is None or len(self._words) > self.REMEMBERED or len(self._pieces) > 10 * self.REMEMBERED:
            self._words, self._pieces, self._starts = Numbered(), np.zeros(0, np.int32), np.zeros(1, np.int64)
        before = len(self._words)
        words = [WORD.findall(" " + text) if text else [] for text in texts]
        used = np.fromiter(map(self._words.__getitem__, chain.from_iterable(words)), np.int64)
        new = self._model.encode([word[1:] for word in islice(self._words, before, None)], num_threads=1)
        # A single space at the end of a text; the model puts none before an empty text.
        new = [tokens or [self._model.piece_to_id(MARKER)] for tokens in new]
        self._pieces = np.concatenate([self._pieces, np.fromiter(chain.from_iterable(new), np.int32)])
        self._starts = np.concatenate([self._starts, self._starts[-1] + list_bounds(_sizes(new))[1:]])
        pieces, starts = pick_lists(self._pieces, self._starts, used)
        return pieces, starts[list_bounds(_sizes(words))]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ends of either ascending array the other has too, for texts of ``size`` bytes in all.

    Each lane is a stretch of the text with a pointer pair of its own; all lanes advance together.
    """
    starts = np.arange(0, size, LANE_BYTES)
    a, b = (np.searchsorted(ends, starts, "right") for ends in (ends_a, ends_b))
    last_a, last_b = (np.append(x[1:], len(ends)) for x, ends in ((a, ends_a), (b, ends_b)))
    shared_a, shared_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while True:
        going = (a < last_a) & (b < last_b)
        if not going.all():  # leave finished lanes behind
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
        if not len(a):
            return shared_a, shared_b
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        shared_a[a[together]] = shared_b[b[together]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)


# Characters tokenized at a time, to bound the memory of a task.
BATCH_CHARS = 1_000_000
# Bytes of packed tokens of either side that are written out at a time.
BATCH_TOKENS = 1_000_000


class _Side:
    """One tokenizer with the bytes of its tokens."""

    def __init__(self, tokenizer: ByteTokenizer | PieceModel):
        self.tokenizer = tokenizer
        self.bytes = pa.array(tokenizer.tokens, pa.large_binary())
        self.sizes = np.array([len(token) for token in tokenizer.tokens])

    def encode(self, texts: list[str], whole: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all texts, their bounds, and whether each text's tokens give back ``whole``."""
        numbers, bounds = self.tokenizer.encode(texts)
        data = b"".join(buffer.to_pybytes() for buffer in self.bytes.take(pa.array(numbers)).buffers()[2:] if buffer)
        edges = list_bounds(self.sizes[numbers])[bounds].tolist()
        return numbers, bounds, np.array([data[low:high] == text
                                          for low, high, text in zip(edges[:-1], edges[1:], whole)])


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each list of numbers, which Spark copies whole instead of number by number."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists one after another, and the bounds of the lists."""
    column = pa.concat_arrays([column])  # starts at its own buffers
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return values.view(kind), (offsets - offsets[0]).astype(np.int64) // kind.itemsize


class TokenAligner:
    """Aligns the tokens of tokenizer A with those of tokenizer B.

    ``align`` returns one row per document: ``doc_id, tokens_a, tokens_b, cuts_a, cuts_b``.
    The tokens are packed numbers of the types ``kinds``; a cut is one byte per token, 1
    where the text is cut after it. The tokens before a common cut form a group, and its
    last tokens are linked. All are empty for a null or empty text, and where the tokens
    of either side don't give back a space and the text. Repeated rows are each aligned;
    no rows give none.
    """

    def __init__(self, a: ByteTokenizer, b: PieceModel):
        self.tokenizers = a, b
        self.n_tokens = len(a.tokens), len(b.tokens)
        self.kinds = tuple(np.min_scalar_type(n) for n in self.n_tokens)

    def _batch(self, ids: pa.Array, texts: list[str | None], sides: list[_Side]) -> pa.RecordBatch:
        kept = np.array([bool(text) for text in texts])
        texts = [text or "" for text in texts]
        whole = [b" " + text.encode() for text in texts]
        found = []
        for side in sides:
            numbers, bounds, same = side.encode(texts, whole)
            kept &= same
            found.append((numbers, bounds))
        tokens, ends = [], []
        for side, (numbers, bounds) in zip(sides, found):
            if not kept.all():
                numbers = numbers[np.repeat(kept, np.diff(bounds))]
                bounds = list_bounds(np.where(kept, np.diff(bounds), 0))
            tokens.append((numbers, bounds))
            ends.append(np.cumsum(side.sizes[numbers]))
        cuts = common_ends(*ends, sum(len(text) for text, keep in zip(whole, kept) if keep))
        return pa.RecordBatch.from_arrays(
            [ids, *(_packed(numbers.astype(kind), bounds) for kind, (numbers, bounds) in zip(self.kinds, tokens)),
             *(_packed(cut.astype(np.uint8), bounds) for cut, (_, bounds) in zip(cuts, tokens))],
            ["doc_id", "tokens_a", "tokens_b", "cuts_a", "cuts_b"])

    def align(self, docs: DataFrame) -> DataFrame:
        """Tokens of every text by both tokenizers, and where their common ends cut it."""
        shared = docs.sparkSession.sparkContext.broadcast(self)  # as large as the vocabularies

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = shared.value
            sides = [_Side(tokenizer) for tokenizer in aligner.tokenizers]
            for part in parts(batches, "n", BATCH_CHARS):
                yield aligner._batch(part.column("doc_id"), part.column("text").to_pylist(), sides)

        texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.length("text"), F.lit(0)).alias("n"))
        return texts.mapInArrow(align, "doc_id long, tokens_a binary, tokens_b binary, cuts_a binary, cuts_b binary")

    def link_counts(self, aligned: DataFrame) -> DataFrame:
        """``token_b, token_a, n``: how often two tokens are linked in all documents.

        Of two tokens that end together one ends with the other. So there are never more
        rows than the tokens of both vocabularies have bytes, however large the corpus.
        """
        kinds = self.kinds

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parts(batches, "size", BATCH_TOKENS):
                links, n = np.unique(_Groups(batch, kinds).links, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(links >> 32), pa.array(links & 0xFFFFFFFF),
                                                  pa.array(n, pa.int64())], ["token_b", "token_a", "n"])

        counted = _sized(aligned).mapInArrow(count, "token_b long, token_a long, n long")
        return counted.groupBy("token_b", "token_a").agg(F.sum("n").alias("n"))

    def rate_links(self, aligned: DataFrame, counts: DataFrame) -> DataFrame:
        """How well each document's links agree with the whole corpus, and a digest of its groups.

        ``n_best`` counts the links that are the most frequent ones of their token of B,
        ``count_sum`` adds up the corpus-wide counts of all links. ``groups_sha256`` is the
        digest of the groups' token numbers (``a1,a2|b1;a3|b2``), empty for a document without tokens.
        """
        known = counts.orderBy("token_b", "token_a").toArrow()  # bounded by the vocabularies, see link_counts
        of_b, of_a, n = (known[name].to_numpy() for name in ("token_b", "token_a", "n"))
        best = np.zeros(self.n_tokens[1], np.int64)
        np.maximum.at(best, of_b, n)
        shared = aligned.sparkSession.sparkContext.broadcast(((of_b << 32) | of_a, n, n == best[of_b]))
        kinds, n_tokens = self.kinds, self.n_tokens

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            links, n, is_best = shared.value
            names = [pa.array([f"{i}{c}" for i in range(size) for c in after], pa.large_string())
                     for size, after in zip(n_tokens, ((",", "|"), (",", ";", "")))]
            for batch in parts(batches, "size", BATCH_TOKENS):
                groups = _Groups(batch, kinds)
                at = np.searchsorted(links, groups.links)
                sums = [list_bounds(values[at])[groups.bounds] for values in (is_best, n)]
                digests = [sha256(text).hexdigest() if text else "" for text in groups.texts(names)]
                numbers = [groups.bounds_a, groups.bounds_b, groups.bounds, groups.bounds, *sums]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(np.diff(x)) for x in numbers), pa.array(digests, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

        return _sized(aligned).mapInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                        "n_best long, count_sum long, groups_sha256 string")


def _sized(aligned: DataFrame) -> DataFrame:
    return aligned.withColumn("size", F.octet_length("tokens_a"))


class _Groups:
    """The groups of a batch of aligned documents: last tokens, links and bounds."""

    def __init__(self, batch: pa.RecordBatch, kinds: tuple[np.dtype, np.dtype]):
        self.a, self.bounds_a = _unpacked(batch.column("tokens_a"), kinds[0])
        self.b, self.bounds_b = _unpacked(batch.column("tokens_b"), kinds[1])
        self.cuts_a, self.cuts_b = (_unpacked(batch.column(name), np.dtype(np.uint8))[0] for name in ("cuts_a", "cuts_b"))
        self.last_a, self.last_b = np.flatnonzero(self.cuts_a), np.flatnonzero(self.cuts_b)
        self.links = (self.b[self.last_b].astype(np.int64) << 32) | self.a[self.last_a]
        self.bounds = np.searchsorted(self.last_a, self.bounds_a)

    def texts(self, names: list[pa.Array]) -> list[bytes]:
        """Each document's groups as text; ``names`` holds every token with each separator that can follow it."""
        after_b = self.cuts_b.astype(np.int64)
        after_b[self.bounds_b[1:][np.diff(self.bounds_b) > 0] - 1] = 2  # nothing follows the last group
        # Before a token stand its side's earlier tokens, and the other side's of the groups closed by then.
        closed_a, closed_b = np.append(0, self.last_a + 1), np.append(0, self.last_b + 1)
        group_a, group_b = (np.cumsum(cuts, dtype=np.int64) - cuts for cuts in (self.cuts_a, self.cuts_b))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + closed_b[group_a]] = self.a * np.int64(2) + self.cuts_a
        order[np.arange(len(self.b)) + closed_a[group_b + 1]] = len(names[0]) + self.b * np.int64(3) + after_b
        joined = pa.concat_arrays(names).take(pa.array(order))
        edges = np.frombuffer(joined.buffers()[1], np.int64)[self.bounds_a + self.bounds_b].tolist()
        data = joined.buffers()[2].to_pybytes() if len(order) else b""
        return [data[low:high] for low, high in zip(edges[:-1], edges[1:])]

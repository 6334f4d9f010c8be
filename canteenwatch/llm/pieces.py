"""Encode texts into vocabulary pieces and back.

A text is cut so that the log scores of its pieces add up to the most (Viterbi
search). Pieces are found in a double-array trie over their UTF-8 bytes, for
all places of a batch at once. Spaces are written as the marker U+2581, and a
character that no piece holds falls back to one piece for each of its bytes, so
decoding gives back every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.batches import Numbered, list_bounds, pick_lists

MARKER = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
# No text is cut between a space and the word after it; no piece crosses these units.
UNIT = re.compile(r" *[^ \n]+|\n| +")


class PieceTrie:
    """Double array: the child of state s by code c is ``base[s] + c`` where ``check`` there is s."""

    def __init__(self, pieces: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for piece, number in pieces.items():
            node = 0
            for byte in piece:
                following = children[node].get(byte)
                if following is None:
                    following = children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = following
            ends[node] = number
        size = len(children) * 2 + 1024
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0] = -2
        lowest_free, waiting = 256, [(0, 0)]  # any code can reach a place from 256 on
        for node, state in waiting:  # grows while it is read: breadth first
            codes = sorted(children[node])
            if not codes:
                continue
            while check[lowest_free] != -1:
                lowest_free += 1
            start = max(1, lowest_free - codes[0])
            while True:
                if start + 512 > len(check):
                    base += [0] * size
                    check += [-1] * size
                    value += [-1] * size
                if all(check[start + code] == -1 for code in codes):
                    break
                start += 1
            base[state] = start
            for code in codes:
                child = children[node][code]
                check[start + code] = state
                value[start + code] = ends[child]
                waiting.append((child, start + code))
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (base, check, value))

    def matches(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in ``codes``: its start, length and number. It must end by ``ends[start]``."""
        at = np.arange(len(codes))
        state = np.zeros(len(codes), np.int32)
        found, depth = [], 0
        while len(at):
            code = codes[at + depth]
            following = self.base[state] + np.minimum(code, 255)
            alive = (self.check[following] == state) & (code < 256)
            at, state = at[alive], following[alive]
            depth += 1
            number = self.value[state]
            whole = number >= 0
            found.append((at[whole], np.full(int(whole.sum()), depth), number[whole]))
            more = at + depth < ends[at]
            at, state = at[more], state[more]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))


class PieceTokenizer:
    """Pieces with log scores; ``byte_ids`` gives the piece of each of the 256 byte values.

    No piece crosses a unit of text, so each unit is encoded once and remembered.
    """
    REMEMBERED = 200_000  # units, and ten times as many pieces

    def __init__(self, pieces: Iterable[tuple[str, int, float]], byte_ids: list[int]):
        pieces = list(pieces)
        if any(MARKER in piece.lstrip(MARKER) or ("\n" in piece and piece != "\n") for piece, _, _ in pieces):
            raise ValueError("a piece may hold spaces only at its start and no line end among other characters")
        self.trie = PieceTrie({piece.encode(): number for piece, number, _ in pieces})
        self.byte_ids = np.array(byte_ids, np.int32)
        self.score = np.zeros(max([*byte_ids, *(number for _, number, _ in pieces)]) + 1)
        self.text = [b""] * len(self.score)
        for byte, number in enumerate(byte_ids):
            self.text[number] = bytes([byte])
        for piece, number, score in pieces:
            self.score[number] = score
            self.text[number] = piece.replace(MARKER, " ").encode()
        # Below every piece, so bytes stand in only where nothing else fits.
        self.score[self.byte_ids] = min((score for _, _, score in pieces), default=0.0) - 10
        self._forget()

    @classmethod
    def from_model(cls, path: str) -> PieceTokenizer:
        """Read a SentencePiece model file.

        The file ranks its pieces by frequency instead of scoring them, so the log
        score of a piece follows from its rank by Zipf's law.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scale = np.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
        return cls(((model.id_to_piece(i), i, -float(np.log(rank) + scale)) for rank, i in enumerate(plain, 1)),
                   [byte_ids[byte] for byte in range(256)])

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all units one after another, and where each unit's pieces start."""
        coded = []
        for unit in units:
            data = np.frombuffer(unit.replace(" ", MARKER).encode(), np.uint8).astype(np.int32)
            if MARKER in unit:  # a marker of the text itself is no space: keep it from matching pieces
                literal = np.frombuffer("".join(
                    "\x01\x01\x01" if c == MARKER else "\x00" * len((MARKER if c == " " else c).encode())
                    for c in unit).encode(), np.uint8)
                data = data + 256 * literal.astype(np.int32)
            coded.append(data)
        codes = np.concatenate(coded)
        length = np.array([len(data) for data in coded])
        start = np.cumsum(length) - length
        unit_of = np.repeat(np.arange(len(units)), length)
        at, size, number = self.trie.matches(codes, (start + length)[unit_of])
        everywhere = np.arange(len(codes))
        at = np.concatenate([everywhere, at])
        number = np.concatenate([self.byte_ids[codes & 255], number])
        kind = np.concatenate([np.zeros(len(codes), np.int64), size])  # 0: a byte standing for itself
        size = np.maximum(kind, 1)

        # Forward from the first place of every unit at once. Within one group of
        # (place, kind) no two steps lead to the same end.
        place = at - start[unit_of[at]]
        width = int(kind.max()) + 1
        order = np.argsort(place * width + kind, kind="stable")
        group = (place * width + kind)[order]
        from_node = (at + unit_of[at])[order]  # unit u has one place more than characters
        to_node, number, size = from_node + size[order], number[order], size[order]
        gain = self.score[number]
        best = np.full(len(codes) + len(units), -np.inf)
        best[start + np.arange(len(units))] = 0
        step = np.zeros(len(best), np.int64)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            reached = best[from_node[low:high]] + gain[low:high]
            better = np.flatnonzero(reached > best[to_node[low:high]])
            best[to_node[low + better]] = reached[better]
            step[to_node[low + better]] = low + better

        # Backward from the last place of every unit at once.
        node, first = start + length + np.arange(len(units)), start + np.arange(len(units))
        open_units, taken, owner = np.arange(len(units)), [], []
        while len(open_units):
            last = step[node[open_units]]
            taken.append(number[last])
            owner.append(open_units)
            node[open_units] = from_node[last]
            open_units = open_units[node[open_units] > first[open_units]]
        owner, taken = np.concatenate(owner[::-1]), np.concatenate(taken[::-1])
        counts = np.bincount(owner, minlength=len(units))
        return taken[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(counts)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts one after another, and the bounds of each text."""
        if len(self._units) > self.REMEMBERED or len(self._pieces) > 10 * self.REMEMBERED:
            self._forget()
        before = len(self._units)
        units = [UNIT.findall(" " + text) if text else [] for text in texts]
        used = np.fromiter(map(self._units.__getitem__, chain.from_iterable(units)), np.int64)
        new = list(islice(self._units, before, None))
        if new:
            pieces, bounds = self._encode_units(new)
            self._pieces = np.concatenate([self._pieces, pieces])
            self._starts = np.concatenate([self._starts, self._starts[-1] + bounds[1:]])
        pieces, starts = pick_lists(self._pieces, self._starts, used)
        return pieces, starts[list_bounds(np.array([len(x) for x in units], np.int64))]

    def _forget(self) -> None:
        self._units, self._pieces, self._starts = Numbered(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def decode(self, pieces: Iterable[int]) -> str:
        """The text that ``encode`` turned into ``pieces``."""
        return b"".join([self.text[number] for number in pieces]).decode("utf-8", "replace")[1:]


def default_vocabulary() -> str:
    """The model file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


# Characters encoded at a time, to bound the memory of a task.
BATCH_CHARS = 500_000


def encode_documents(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Encode the text of every row of ``docs`` and decode it again.

    Columns: doc_id; pieces, array of piece numbers; n_pieces; restored, whether
    decoding gave the text back. A null text has null pieces, no count and no
    verdict; an empty text has no pieces. Repeated rows are each encoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # as large as its vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        spelled = pa.array(model.text, pa.large_binary())
        sizes = np.array([len(piece) for piece in model.text])
        for batch in batches:
            low = 0
            size = np.cumsum(batch.column("n").to_numpy())
            while low < len(size):
                before = size[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(size, before + BATCH_CHARS, "right")))
                part = batch.slice(low, high - low)
                low = high
                texts = part.column("text").to_pylist()
                pieces, bounds = model.encode([text or "" for text in texts])
                # All pieces' bytes one after another, cut where the texts end.
                data = b"".join(x.to_pybytes() for x in spelled.take(pa.array(pieces)).buffers()[2:] if x)
                ends = np.concatenate([[0], np.cumsum(sizes[pieces])])[bounds].tolist()
                restored = [None if text is None else data[a:b] == (b" " + text.encode() if text else b"")
                            for text, a, b in zip(texts, ends, ends[1:])]
                missing = np.array([text is None for text in texts])
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32(), mask=np.append(missing, False)), pa.array(pieces, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(np.diff(bounds), pa.int64(), mask=missing),
                     pa.array(restored, pa.bool_())], ["doc_id", "pieces", "n_pieces", "restored"])

    texts = docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("n"))
    return texts.mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean")

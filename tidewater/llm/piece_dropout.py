"""Varied SentencePiece segmentations: merges that a keyed hash skips."""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import mix, slices

CACHED_NODES = 200_000
#: Longer segments are cut at each occurrence, with their agenda in a heap. A cut of n characters takes under 3 n steps.
LONG_SEGMENT = 32
_NONE = 2**31 - 1
#: No piece joins these: a line break, spaces with the word after them, spaces at a line's end.
_SEGMENT = re.compile(r"\n| *[^ \n]+| +")


class PieceVocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback, with a plain space for its space mark."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = self.model = SentencePieceProcessor(model_file=model_file)
        self.ranks: dict[str, int] = {}  # by merge order, the highest score first
        self.ids: dict[str, int] = {}
        self.bytes, self.text = [0] * 256, [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)], self.text[i] = i, bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace("▁", " ")
                self.ids[piece], self.text[i] = i, piece.encode()
        order = sorted(self.ids.items(), key=lambda p: (-model.get_score(p[1]), p[1]))
        self.ranks = {piece: rank for rank, (piece, _) in enumerate(order)}
        if any("\n" in p or " " in p.lstrip(" ") or any(a.isalpha() and b in ".," for a, b in zip(p, p[1:])) for p in self.ids):
            raise ValueError("the model has pieces that join words, or a letter and a mark; its texts can't be cut there")
        # The same as arrays, to cut many segments at once: ids by rank, and what any two pieces join to.
        self.ids_by_rank = np.array([i for _, i in order], "<i4")
        self.characters = len(order) + np.arange(0x110000, dtype=np.int32)  # those without a piece join nothing
        joins = []
        for piece, rank in self.ranks.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = rank
            for cut in range(1, len(piece)):
                left, right = self.ranks.get(piece[:cut]), self.ranks.get(piece[cut:])
                if left is not None and right is not None:
                    joins.append((left << 32 | right, rank))
        self.pairs, self.joined = np.array(sorted(joins) + [(2**63 - 1, _NONE)], np.int64).T.copy()
        self.inner = np.isin(np.arange(len(self.text)), self.bytes[0x80:0xC0])  # bytes inside a character
        self.lead = len(model.encode("\n"))

    def cut(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Merges, number of ids and ids of segments, by the library itself; None if it changes their text."""
        # After a line break, which no piece joins, the library puts no space before a segment.
        found = [ids[self.lead:] for ids in self.model.encode(["\n" + s for s in segments], num_threads=1)]
        sizes, flat = np.fromiter(map(len, found), np.int64, len(found)), list(chain.from_iterable(found))
        if b"".join(map(self.text.__getitem__, flat)) != "".join(segments).encode():
            return None
        ids, ends = np.array(flat, "<i4"), np.cumsum(sizes)
        pieces = np.concatenate([[0], np.cumsum(~self.inner[ids])])
        return np.fromiter(map(len, segments), np.int64, len(segments)) - pieces[ends] + pieces[ends - sizes], sizes, ids

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each left and right piece make together."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], _NONE)

    def ids_of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all ids; a character without a piece has one for each byte."""
        widths, strange = np.ones(len(pieces), np.int64), pieces >= len(self.ids_by_rank)
        found = [chr(p - len(self.ids_by_rank)).encode() for p in pieces[strange].tolist()]
        widths[strange] = list(map(len, found))
        ids = np.repeat(self.ids_by_rank[np.where(strange, 0, pieces)], widths)
        ids[np.repeat(strange, widths)] = [self.bytes[b] for b in b"".join(found)]
        return widths, ids


class Segmenter:
    """Cuts segments of text into piece ids, and remembers each by the merges that were skipped.

    A cut takes one candidate merge after the other. A node stands for a segment and the steps at
    which its candidate is skipped; it has the ids that come out and how many steps that took.
    Each occurrence draws its own steps to skip, so any segmentation can come up anywhere; one that
    came up before is only looked up. Node 0 has no ids, and LONG stands for a longer segment."""

    LONG = 1

    def __init__(self, vocabulary: PieceVocabulary, dropout: float):
        self.vocabulary, self.dropout = vocabulary, dropout
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}  # the node of a segment, and of the marks after it times 2^32
        self.whole: dict[str, int] = {}  # nodes without a skip
        self.skipping: dict[int, int] = {}  # by node and the next step to skip
        self.texts: list[str] = []
        self.nodes = np.zeros((6, 2), np.int64)  # text, node with one skip less, skipped step, steps, first id, ids
        self.ids = np.zeros(0, "<i4")

    def gaps(self, draws: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """How many candidates pass before the next skip, for the skip number ``turn`` of each draw."""
        if self.dropout <= 0 or self.dropout >= 1:
            return np.full(len(draws), 0 if self.dropout >= 1 else _NONE)
        mixed = mix(draws + np.asarray(turn + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        share = ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        return (np.log(share) / np.log1p(-self.dropout)).astype(np.int64)

    def split(self, segment: str, draw: np.uint64) -> list[int]:
        """The ids of one segment: merge neighbours into the best piece of the vocabulary, leftmost first,
        until none is left. A candidate that is skipped is so for good. The agenda is a heap, whose
        cost hardly grows with the segment's length."""
        ranks, symbols = self.vocabulary.ranks, list(segment)
        size, most, step = len(symbols), 3 * len(symbols), -1
        skips = set((np.cumsum(self.gaps(np.full(most, draw), np.arange(most)) + 1) - 1).tolist()) if self.dropout > 0 else ()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(rank, i, 2) for i in range(size - 1) if (rank := ranks.get(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            rank, left, length = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= size or len(symbols[left]) + len(symbols[right]) != length:
                continue
            step += 1
            if step in skips:
                continue
            piece = symbols[left] + symbols[right]
            symbols[left], symbols[right], end = piece, "", after[right]
            after[left] = end
            if end < size:
                before[end] = left
                if (rank := ranks.get(piece + symbols[end])) is not None:
                    heapq.heappush(agenda, (rank, left, length + len(symbols[end])))
            if (start := before[left]) >= 0 and (rank := ranks.get(symbols[start] + piece)) is not None:
                heapq.heappush(agenda, (rank, start, length + len(symbols[start])))
        ids: list[int] = []
        for piece in filter(None, symbols):
            known = self.vocabulary.ids.get(piece)
            ids.extend([self.vocabulary.bytes[b] for b in piece.encode()] if known is None else [known])
        return ids

    def learn(self, segments: set[str]) -> None:
        """Cut new segments without a skip."""
        parts = {s: _parts(s) for s in segments if len(s) <= LONG_SEGMENT}
        new = {p for both in parts.values() for p in both if p and p not in self.whole}
        marked = {p for p in new if "▁" in p}  # the library takes this character for a space
        for group in (new - marked, marked):
            group, first = sorted(group, key=len), len(self.texts)
            self.texts += group
            text = np.arange(first, len(self.texts))
            none, cut = np.zeros_like(text), self.vocabulary.cut(group)
            nodes = self._add(text, none, none - 1) if cut is None else self._append(text, none, none - 1, *cut)
            self.whole.update(zip(group, nodes.tolist()))
        self.known.update((s, self.whole[core] | (self.whole[marks] << 32 if marks else 0)) for s, (core, marks) in parts.items())

    def skip(self, nodes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """The nodes that skip one more step than these."""
        codes, back = np.unique(nodes << 8 | steps, return_inverse=True)
        found = np.fromiter(map(self.skipping.get, codes.tolist(), repeat(0)), np.int64, len(codes))
        new = np.flatnonzero(found == 0)
        new = new[np.argsort(self.nodes[0, codes[new] >> 8], kind="stable")]  # about by length
        found[new] = self._add(self.nodes[0, codes[new] >> 8], codes[new] >> 8, codes[new] & 255)
        self.skipping.update(zip(codes[new].tolist(), found[new].tolist()))
        return found[back]

    def _add(self, text: np.ndarray, parent: np.ndarray, step: np.ndarray) -> np.ndarray:
        skips, above = [step], parent
        while above.any():
            skips.append(np.where(above > 0, self.nodes[2, above], -1))
            above = self.nodes[1, above]
        skips, cuts = np.stack(skips, 1), []
        for at in range(0, len(text), 6_000):
            cuts.append(self._cut([self.texts[t] for t in text[at:at + 6_000].tolist()], skips[at:at + 6_000]))
        if not cuts:
            return text
        steps, sizes, ids = map(np.concatenate, zip(*cuts))
        return self._append(text, parent, step, steps, sizes, ids)

    def _append(self, text, parent, step, steps, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        first, begin = self.nodes.shape[1], len(self.ids) + np.cumsum(sizes) - sizes
        self.nodes = np.concatenate([self.nodes, np.stack([text, parent, step, steps, begin, sizes])], 1)
        self.ids = np.concatenate([self.ids, ids])
        return np.arange(first, self.nodes.shape[1])

    def _cut(self, segments: list[str], skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps, number of ids and ids of segments, each as split cuts it. One row a segment holds its
        pieces and its agenda; each step takes one candidate of every row."""
        join = self.vocabulary.join
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        places = np.arange(lengths.max() + 1)
        inside = places < lengths[:, None]
        pieces = np.full(inside.shape, _NONE, np.int32)
        pieces[inside] = self.vocabulary.characters[np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")]
        agenda = np.full(pieces.shape, _NONE, np.int32)
        agenda[:, :-1] = join(pieces[:, :-1], pieces[:, 1:])
        live, steps, step = np.arange(len(segments)), np.zeros(len(segments), np.int64), 0
        while len(live):
            left = agenda[live].argmin(1)
            rank = agenda[live, left]
            live, left, rank = (x[rank < _NONE] for x in (live, left, rank))
            steps[live] += 1
            skip = (skips[live] == step).any(1)
            agenda[live[skip], left[skip]] = _NONE
            rows, left, rank = (x[~skip] for x in (live, left, rank))
            step += 1
            row, old, ranks = np.arange(len(rows)), pieces[rows], agenda[rows]
            merged = old.copy()
            np.copyto(merged[:, :-1], old[:, 1:], where=places[:-1] > left[:, None])
            merged[row, left] = rank
            after = ranks.copy()
            np.copyto(after[:, :-1], ranks[:, 1:], where=places[:-1] >= left[:, None])
            after[row, left] = join(rank, merged[row, left + 1])
            row, rank, left = (x[left > 0] for x in (row, rank, left))
            after[row, left - 1] = join(merged[row, left - 1], rank)
            pieces[rows], agenda[rows] = merged, after
        inside = pieces != _NONE
        widths, ids = self.vocabulary.ids_of(pieces[inside])
        ends = np.concatenate([[0], np.cumsum(widths)])[np.cumsum(inside.sum(1))]
        return steps, np.diff(ends, prepend=0), ids

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, one after the other, and where each text's end. A space goes before each
        text, as in SentencePiece; an empty one has no ids. ``keys`` are the texts' seeds."""
        if self.nodes.shape[1] > CACHED_NODES or len(self.ids) > 16 * CACHED_NODES:
            self.clear()
        cut = [_SEGMENT.findall(" " + text) if text else [] for text in texts]
        segments, counts = list(chain.from_iterable(cut)), np.array(list(map(len, cut)), np.int64)
        self.learn(set(segments).difference(self.known))
        found = np.fromiter(map(self.known.get, segments, repeat(self.LONG)), np.int64, len(segments))
        nodes = np.stack([found & 0xFFFFFFFF, found >> 32], 1).reshape(-1)
        place = np.arange(len(nodes)) - np.repeat(2 * (np.cumsum(counts) - counts), 2 * counts)
        draws = mix(np.repeat(keys.astype(np.uint64), 2 * counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        long = [(2 * i + n, part) for i in np.flatnonzero(found == self.LONG).tolist() for n, part in enumerate(_parts(segments[i])) if part]
        if long:
            ids = [self.split(part, draws[i]) for i, part in long]
            none = np.zeros(len(long), np.int64)
            nodes[[i for i, _ in long]] = self._append(none, none, none, none, np.array(list(map(len, ids))), np.array(list(chain.from_iterable(ids)), "<i4"))
        live, turn = np.flatnonzero(self.nodes[3, nodes]), 0
        step = self.gaps(draws[live], 0)
        while len(live):
            due = step < self.nodes[3, nodes[live]]
            live, step, turn = live[due], step[due], turn + 1
            nodes[live] = self.skip(nodes[live], step)
            step = step + 1 + self.gaps(draws[live], turn)
        sizes = self.nodes[5, nodes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.nodes[4, nodes] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], 2 * np.cumsum(counts)])]


def _parts(segment: str) -> tuple[str, str]:
    """A segment without the marks at its end, and those: no piece joins a letter and the mark after it."""
    core = segment.rstrip(".,")
    return (core, segment[len(core):]) if core[-1:].isalpha() else (segment, "")


@functools.cache
def _vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


@functools.cache
def _segmenter(model_file: str, dropout: float) -> Segmenter:
    """Kept by the Python worker so that its tasks share what they have cut."""
    return Segmenter(_vocabulary(model_file), dropout)


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1, copy: Column | None = None) -> DataFrame:
    """Encode every whole text with merge dropout: (doc_id, ids array<int>).

    Each occurrence of a word draws the merges it skips by hash of ``seed``, the document's id, its
    ``copy`` and the word's place. So a word's pieces differ within and between documents, while a
    rerun gives the same ids; another seed gives others. ``copy`` tells rows with the same id apart.
    With dropout 0 the ids are SentencePiece's own. Characters outside the vocabulary become
    bytes, so decode_pieces restores each text exactly. Null and empty texts have no ids. The model
    file must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model_file, dropout)
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                ids, ends = segmenter.encode(part.column("text").to_pylist(), part.column("key").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    key = F.xxhash64(F.lit(seed), "doc_id", F.lit(0) if copy is None else copy)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), key.alias("key")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Restore the texts of (doc_id, ids): (doc_id, ids, text). No ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _vocabulary(model_file).text
        for batch in batches:
            ids = batch.column("ids")
            ends = np.cumsum([0] + ids.value_lengths().fill_null(0).to_pylist()).tolist()
            flat = ids.flatten().to_numpy()
            texts = [b"".join(map(pieces.__getitem__, flat[a:b].tolist()))[1:] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")

"""Token ids in compressed shards, each a wavelet matrix."""

from __future__ import annotations

import functools
import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import partitions, slices

SHARD_TOKENS = 1 << 22
CACHED_WORDS = 1_000_000
MARKS = b".,;:!?#$%&*|"


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest bit first; each plane's ids are ordered by the
    planes above it, zeros first. Counts of ones before each 64-bit word answer rank."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes  # planes: 64-bit words
        self.before = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in planes]
        self.zeros = [length - int(b[-1]) for b in self.before]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, top = [], int(ids.max(initial=0))
        ids = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        for bit in reversed(range(top.bit_length())):
            ones = ids & ids.dtype.type(1 << bit) != 0
            packed = np.packbits(ones, bitorder="little")
            planes.append(np.frombuffer(packed.tobytes() + bytes(-len(packed) % 8), np.uint64))
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])  # faster than by a mask
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        planes = b"".join(p.tobytes() for p in self.planes)
        return struct.pack("<QI", self.length, len(self.planes)) + zstandard.ZstdCompressor(level=1).compress(planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, count = struct.unpack_from("<QI", data)
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[12:]), np.uint64)
        return cls(length, list(planes.reshape(count, len(planes) // max(count, 1))))

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        word, bits = divmod(at, 64)
        return int(self.before[plane][word]) + (int(self.planes[plane][word]) & (1 << bits) - 1).bit_count() if bits else int(self.before[plane][word])

    def __getitem__(self, at: int) -> int:
        value = 0
        for n in range(len(self.planes)):
            ones, bit = self._ones(n, at), int(self.planes[n][at // 64]) >> at % 64 & 1
            value, at = value << 1 | bit, self.zeros[n] + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the first ``end`` places' occurrences of ``value`` lie below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for n in range(len(self.planes)):
            a, b = self._ones(n, start), self._ones(n, end)
            bit = value >> (len(self.planes) - 1 - n) & 1
            start, end = (self.zeros[n] + a, self.zeros[n] + b) if bit else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``end`` ids, or among all."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def find(self, value: int, number: int) -> int:
        """The position of occurrence ``number`` (from 0) of ``value``."""
        start, stop = self._range(value, self.length)
        if not 0 <= number < stop - start:
            raise IndexError(number)
        at = start + number
        for n in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - n) & 1
            rank = at - self.zeros[n] if bit else at
            low, high = 0, self.length  # the first position with rank + 1 such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(n, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > rank else (middle + 1, high)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for n in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[n].view(np.uint8), count=self.length, bitorder="little").view(bool)
            out[self.zeros[n]:] |= out.dtype.type(1 << len(self.planes) - 1 - n)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)], above[np.flatnonzero(ones)] = out[:self.zeros[n]], out[self.zeros[n]:]
            out = above
        return out.astype(np.uint32)


class WordEncoder:
    """Encodes texts through a cache of words, for tokenizers that drop white space and never join
    what it parts. Each new word goes to the tokenizers library once."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), {}
        suffix, pieces = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.last = np.zeros(max(pieces.values(), default=0) + 1, bool)  # ids that end a word, if the model marks them
        self.last[[i for piece, i in pieces.items() if suffix and piece.endswith(suffix)]] = True

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; those of letters alone many at a time, parted again where a word ends."""
        texts = [w.decode() for w in words]
        letters = [t for t in texts if t.isalpha()] if self.last.any() else []
        groups = [letters[at:at + 100] for at in range(0, len(letters), 100)]
        single = [t for t in texts if not t.isalpha()] if self.last.any() else texts
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update((t.encode(), data[a:b]) for t, a, b in zip(group, [0, *ends], ends))
            else:  # the tokenizer cuts one of these words in two
                single += group
        found = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        self.known.update((t.encode(), array("I", f.ids).tobytes()) for t, f in zip(single, found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, one after the other, and where each text's start and end."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set(distinct).difference(self.known)
        # "word," is "word" and ",": a letter and the marks after it are never one piece
        ends = {w: core for w in new if w[-1:] in MARKS and (core := w.rstrip(MARKS))[-1:].isalpha()}
        new.difference_update(ends)
        new.update(ends.values(), (w[len(core):] for w, core in ends.items()))
        self._learn(list(new.difference(self.known)))
        self.known.update((w, self.known[core] + self.known[w[len(core):]]) for w, core in ends.items())
        found = list(map(self.known.__getitem__, distinct))
        widths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places, word = np.cumsum(widths) - widths, words.indices.to_numpy()
        sizes = widths[word]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(places[word] - stops[:-1], sizes) + np.arange(stops[-1])]
        return ids, stops[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])]


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker, so that its tasks share the words they know."""
    return WordEncoder(tokenizer_file)


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text, add ``end_id`` to each, and write the ids in ascending doc_id order.

    The folder ``path``, which must be new, gets Parquet files with a row for each shard of about
    SHARD_TOKENS ids: its number in order, the doc_ids and lengths of its documents, and the
    compressed wavelet matrix, which WaveletMatrix.from_bytes opens without Spark. A document is
    never split over shards. Null texts count as empty and give ``end_id`` alone; null ids come
    first. ``tokenizer_file`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        first, number, held = TaskContext.get().partitionId() << 32, 0, []
        ids, size = [], 0

        def shard() -> pa.RecordBatch:
            blob = WaveletMatrix.build(np.concatenate(held)).to_bytes()
            return pa.RecordBatch.from_arrays([
                pa.array([first + number]), pa.array([size]), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(h) for h in held]], pa.list_(pa.int64())), pa.array([blob], pa.binary())],
                ["shard", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for part in slices(batch):
                tokens, ends = encoder.encode(part.column("text"))
                tokens, ends = np.insert(tokens, ends[1:], end_id), (ends + np.arange(len(ends))).tolist()
                for doc_id, start, end in zip(part.column("doc_id").to_pylist(), ends, ends[1:]):
                    ids.append(doc_id), held.append(tokens[start:end])
                    size += len(held[-1])
                    if size >= SHARD_TOKENS:
                        yield shard()
                        number, held, ids, size = number + 1, [], [], 0
        if held:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    (ordered.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary")
     .write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of shards: (doc_id, start, n_tokens, ids_crc32), where ``start``
    counts the ids before the document and the CRC-32 is of its ids as little-endian 32-bit
    integers."""
    shards = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {k: v[0].as_py() for k, v in zip(batch.schema.names, batch.slice(row, 1).columns)}
                data, lengths = memoryview(WaveletMatrix.from_bytes(shard["matrix"]).ids().tobytes()), np.array(shard["lengths"])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), shard["lengths"])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard["shard"]] * len(sums), pa.int64()), pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row a shard
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"))
    found = shards.select("shard", "doc_ids", "lengths", "matrix").mapInArrow(
        decode, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")

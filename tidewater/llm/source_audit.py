"""How far the sources of a language differ in the words they use."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, partitions, slices

#: Terms of one transducer at most; a larger vocabulary gets several, each for a range of terms.
TERMS = 1 << 18
SLICE_BYTES = 16 << 20
#: So many neighbouring scan tasks send a source's terms to the same task, which adds them up.
NEIGHBOURS = 8
#: Counts that a task holds before it passes them on.
HELD = 1 << 23
#: What each byte of a text counts as: A-Z in lower case, a-z and all of every character beyond
#: ASCII as they are, and 0 for the rest, which separates terms.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


class Transducer:
    """A minimal acyclic automaton over sorted distinct terms that numbers them in that order.

    Every edge holds how many terms come before those it leads to, so the sum along a term's path is the
    term's number. States that accept the same endings are one state."""

    def __init__(self, terms: Iterable[bytes]):
        states: dict[tuple, int] = {}
        below: list[int] = []
        path, last = [(False, [])], b""

        def close(depth: int) -> int:
            state = -1
            while len(path) > depth:
                final, edges = path.pop()
                state = states.setdefault((final, tuple(edges)), len(states))
                if state == len(below):
                    below.append(final + sum(below[to] for _, to in edges))
                if path:
                    path[-1][1].append((last[len(path) - 1], state))
            return state

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(shared + 1)
            path.extend((False, []) for _ in term[shared:])
            path[-1] = (True, path[-1][1])
            last = term
        self.root = close(0)
        keys, targets, skips = [], [], []
        for state, (final, edges) in enumerate(states):
            before = int(final)
            for byte, to in edges:
                keys.append(state << 8 | byte)
                targets.append(to)
                skips.append(before)
                before += below[to]
        self.keys, self.targets, self.skips = (np.array(x, np.int64) for x in (keys, targets, skips))
        self.final = np.array([final for final, _ in states], bool)

    def numbers(self, terms: list[bytes]) -> np.ndarray:
        """The number of each term, or -1. All terms take a step at a time together."""
        data = np.frombuffer(b"".join(terms), np.uint8)
        ends = np.cumsum([len(t) for t in terms], dtype=np.int64)
        at = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        state, found = np.full(len(terms), self.root), np.zeros(len(terms), np.int64)
        open_ = np.flatnonzero(at < ends)
        while len(open_):
            key = state[open_] << 8 | data[at[open_]]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key if len(self.keys) else np.zeros(len(key), bool)
            state[open_[~hit]] = -1
            open_, edge = open_[hit], edge[hit]
            state[open_], found[open_] = self.targets[edge], found[open_] + self.skips[edge]
            at[open_] += 1
            open_ = open_[at[open_] < ends[open_]]
        found[(state < 0) | ~self.final[state]] = -1
        return found


def split_terms(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The terms of all texts: (which of the distinct terms each is, the distinct terms, its text)."""
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    folded = FOLD[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.concatenate([[False], folded != 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(folded[folded != 0])])
    coded = terms.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(np.cumsum(lengths), starts, side="right")


def _counted(keys: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each pair of key and code occurs: (keys, codes, counts)."""
    pairs, counts = np.unique(keys.astype(np.int64) * max(size, 1) + codes, return_counts=True)
    return pairs // max(size, 1), pairs % max(size, 1), counts


def _group_codes(*columns: pa.Array) -> tuple[np.ndarray, list[tuple]]:
    """A number for each distinct row of the columns, and those rows."""
    rows = list(zip(*(c.to_pylist() for c in columns)))
    names = {row: i for i, row in enumerate(dict.fromkeys(rows))}
    return np.array([names[r] for r in rows], np.int64), list(names)


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """The (lang, term) pairs that occur in at least ``least`` documents; a document counts once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                codes, terms, text = split_terms(part.column("text").to_pylist())
                language, names = _group_codes(part.column("lang"))
                text, code, _ = _counted(text, codes, len(terms))
                group, code, found = _counted(language[text], code, len(terms))
                yield pa.RecordBatch.from_arrays([pa.array([names[g][0] for g in group], pa.string()),
                                                  terms.take(pa.array(code)).cast(pa.binary()), pa.array(found, pa.int64())], ["lang", "term", "docs"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, term binary, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term"))


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """The sorted terms, cut into parts of about TERMS: (part, lang, first, terms), a row for each language in
    a part. Parts follow the order of the terms."""
    terms = materialize(terms)
    ranges = max(1, -(-terms.count() // TERMS))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        for batch in batches:
            for lang, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist()):
                held.setdefault(lang, []).append(term)
        for lang, found in held.items():
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "lang": pa.array([lang]),
                "first": pa.array([found[0]], pa.binary()), "terms": pa.array([found], pa.list_(pa.binary()))})

    return materialize(terms.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
                       .mapInArrow(gather, "part int, lang string, first binary, terms array<binary>"))


def count_terms(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each source uses each term of its language's vocabulary: (lang, source, ordinal, term, count).

    Ordinals follow the order of the terms' bytes. Each task holds the transducers of one part of the vocabulary and a
    share of the texts' terms, added up by slices of text, streams through it. So neither a large vocabulary
    nor a frequent term ends up in one task, and nothing passes through the driver but the first term of each part."""
    bounds: dict[str, tuple[list[bytes], list[int]]] = {}
    parts = 1
    for r in vocabulary.select("part", "lang", "first").orderBy("part").collect():
        firsts, numbers = bounds.setdefault(r["lang"], ([], []))
        firsts.append(bytes(r["first"]))
        numbers.append(r["part"])
        parts = max(parts, r["part"] + 1)
    shares = -(-partitions(docs.sparkSession) // parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() // NEIGHBOURS
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                codes, terms, text = split_terms(part.column("text").to_pylist())
                group, names = _group_codes(part.column("lang"), part.column("source"))
                group, code, found = _counted(group[text], codes, len(terms))
                words, rows = terms.to_pylist(), []
                cuts = np.searchsorted(group, np.arange(len(names) + 1))
                for (lang, source), a, b in zip(names, cuts, cuts[1:]):
                    firsts, numbers = bounds.get(lang, ([], []))
                    sent: dict[int, tuple[list, list]] = {}
                    for c, n in zip(code[a:b].tolist(), found[a:b].tolist()):
                        at = bisect_right(firsts, words[c]) - 1
                        if at >= 0:
                            kept = sent.setdefault(numbers[at], ([], []))
                            kept[0].append(words[c])
                            kept[1].append(n)
                    share = (turn + zlib.crc32(f"{lang}\0{source}".encode())) % shares
                    rows += [{"task": number * shares + share, "part": number, "lang": lang, "source": source, "terms": held,
                              "counts": counts} for number, (held, counts) in sent.items()]
                yield pa.RecordBatch.from_pylist(rows, sent_schema)

    sent_schema = pa.schema([("task", pa.int32()), ("part", pa.int32()), ("lang", pa.string()), ("source", pa.string()),
                             ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])
    sent = "task int, part int, lang string, source string, terms array<binary>, counts array<long>"

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines: dict[str, tuple[int, Transducer, pa.Array]] = {}
        sums: dict[tuple[str, str], np.ndarray] = {}

        def added_up() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in sums.items():
                (part, _, terms), number = machines[lang], np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(number), pa.string()), pa.array([source] * len(number), pa.string()), pa.array((part << 32) + number),
                     terms.take(pa.array(number)), pa.array(counts[number])], ["lang", "source", "ordinal", "term", "count"])
            sums.clear()

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["counts"] is None:
                    machines[row["lang"]] = row["part"], Transducer(row["terms"]), pa.array(row["terms"], pa.binary())
                    continue
                _, machine, terms = machines[row["lang"]]
                number = machine.numbers(row["terms"])
                held = sums.setdefault((row["lang"], row["source"]), np.zeros(len(terms), np.int64))
                held[number[number >= 0]] += np.array(row["counts"], np.int64)[number >= 0]
                if sum(map(len, sums.values())) > HELD:
                    yield from added_up()
        yield from added_up()

    copies = (vocabulary.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
              .select((F.col("part") * shares + F.col("share")).alias("task"), "part", "lang", F.lit(None).cast("string").alias("source"),
                      "terms", F.lit(None).cast("array<long>").alias("counts")))
    return (copies.union(docs.select("lang", "source", "text").mapInArrow(deal, sent))
            .repartitionById(parts * shares, "task").sortWithinPartitions(F.col("counts").isNotNull())
            .mapInArrow(stream, "lang string, source string, ordinal long, term binary, count long")
            .groupBy("lang", "source", "ordinal", "term").agg(F.sum("count").alias("count")))


def _rate(count: Column, total: Column, terms: Column, scale: int, smooth: int) -> Column:
    """1 + floor(scale * (count + smooth) / (total + smooth * terms)), in whole numbers throughout."""
    above = (count + smooth).cast("decimal(19,0)") * F.lit(scale).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, (total + smooth * terms).cast("decimal(19,0)"))


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50, scale: int = 1_000_000_000, smooth: int = 5) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    A term is a run of letters A-Z, a-z and characters beyond ASCII, A-Z in lower case. A language keeps
    the terms that at least ``least`` of its documents have. A source's rate of a kept term is
    1 + floor(scale * (count + smooth) / (total + smooth * terms)); a language has rates too, from all its
    sources. Part ``pair`` has every other source of the language, with the sum of the differences of
    their rates over all kept terms. Part ``term`` has the ``top`` terms that a source uses at a higher rate than its
    language, with the difference. Ranks go by value, then by the bytes of the item.

    Null texts, languages and sources count as empty strings. Repeated rows count again. A source without
    terms is compared like any other; if its language keeps none, the sums are 0. Other columns are ignored.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(blank("lang"), blank("source"), blank("text").cast("binary").alias("text"))
    counts = materialize(count_terms(docs, build_vocabulary(frequent_terms(docs, least))))
    by_lang = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("count"))
    languages = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = materialize(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                         .na.fill(0, ["total", "terms", "lang_total"]))
    rate = lambda count, total: _rate(count, total, F.col("terms"), scale, smooth)

    rated = counts.join(groups, ["lang", "source"]).withColumn("rate", rate(F.col("count"), F.col("total")))
    above = (rated.join(by_lang.select("lang", "ordinal", F.col("count").alias("lang_count")), ["lang", "ordinal"])
             .withColumn("value", F.col("rate") - rate(F.col("lang_count"), F.col("lang_total"))).where("value > 0")
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")))
             .where(F.col("rank") <= top))
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")

    sources: dict[str, dict[str, int]] = {}  # the result has their number squared, so they fit the driver
    for r in groups.where("terms > 0").select("lang", "source", rate(F.lit(0), F.col("total")).alias("rate")).orderBy("lang", "source").collect():
        sources.setdefault(r["lang"], {})[r["source"]] = r["rate"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang, rates in zip(batch.column("lang").to_pylist(), batch.column("rates").to_pylist()):
                names = sources[lang]
                if lang not in sums:
                    sums[lang] = np.zeros((len(names), len(names)), np.int64), {s: i for i, s in enumerate(names)}, np.array(list(names.values()), np.int64)
                total, place, unused = sums[lang]
                line = unused.copy()
                for r in rates:
                    line[place[r["source"]]] = r["rate"]
                total += np.abs(line[:, None] - line)
        for lang, (total, place, _) in sums.items():
            names = list(place)
            for i, name in enumerate(names):
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(names)), "source": pa.array([name] * len(names)),
                                                  "item": pa.array(names), "value": pa.array(total[i])})

    by_term = rated.groupBy("lang", "ordinal").agg(F.collect_list(F.struct("source", "rate")).alias("rates")).select("lang", "rates")
    sums = by_term.mapInArrow(compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                                    F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms)

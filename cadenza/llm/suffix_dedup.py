"""Remove every passage of a corpus that also occurs elsewhere, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it starts at another place too, in any text.
Comparing all such strings of a large corpus at once would take a record per byte, so strings
meet at anchors instead. The anchor of a string is the place inside it whose next ``ANCHOR`` bytes have
the smallest hash. Equal strings have equal anchors, and neighbouring strings mostly share theirs:
one record for a run of strings with the same anchor is enough.

1. Runs whose anchor occurs nowhere else hold nothing repeated.
2. Runs that are equal as a whole are repeated as a whole.
3. The other runs of an anchor are cut from the texts and their suffixes sorted: a mergesort whose
   comparisons find the common extension of two suffixes by binary search over prefix polynomial
   hashes. Neighbours with ``LENGTH`` bytes in common are repeats, once their bytes prove it.
4. An anchor in very many surroundings, such as a phrase that everyone uses, has more runs than one
   task can hold. Its strings are counted by hash instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import append, saved, short_batches, slices, texts_of
from cadenza.llm.rolling import PrefixHashes, mixed
from cadenza.operators.skew import spread_hot_keys
from cadenza.shipping import ship

ship(__name__)

LENGTH, ANCHOR = 200, 64
# Longer texts are scanned in overlapping pieces; places in a piece must fit into 24 bits.
PIECE = 8 << 20
KEY = ["text_a", "text_b"]
RUN = ["anchor", "run", "shape"]
WINDOW_BYTES = 1 << 20
# Different runs of one anchor that a single task compares at most.
MOST_RUNS = 10_000


def text_keys(texts: list[bytes]) -> list[np.ndarray]:
    """A 128-bit digest of each text, as two columns."""
    import xxhash

    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), ">i8").astype(np.int64).reshape(-1, 2)
    return [both[:, 0], both[:, 1]]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(values)] = values
    full = full.reshape(-1, width)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    back = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def find_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: text number, start, strings, bytes to the anchor, two hashes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    ends = np.cumsum([len(x) for x in texts])
    hashes = PrefixHashes(data)
    anchors = mixed(hashes.every(ANCHOR))
    low = np.uint64((1 << 24) - 1)
    least = sliding_least(anchors & ~low | np.arange(len(anchors), dtype=np.uint64), LENGTH - ANCHOR + 1) & low
    at = np.arange(len(least))
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(least)]
    inside = at + LENGTH <= ends[text]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    total = np.append(0, np.cumsum(inside))
    count = total[np.append(start[1:], len(least))] - total[start]
    anchor = least[start].astype(np.int64)
    whole = mixed(hashes.of(start, count + LENGTH - 1))
    text = text[start]
    return text, start - np.append(0, ends)[text], count, anchor - start, anchors[anchor].view(np.int64), whole.view(np.int64)


def runs(docs: DataFrame) -> DataFrame:
    """All runs of all texts; ``shape`` holds the number of strings and the bytes to the anchor."""

    def scan(batches):
        for part in slices(batches, "text"):
            texts = [x.encode() for x in texts_of(part.column("text"))]
            keys = text_keys(texts)
            pieces = [(i, k, x[k : k + PIECE + LENGTH - 1]) for i, x in enumerate(texts) for k in range(0, max(len(x) - LENGTH + 1, 1), PIECE)]
            groups = [pieces] if sum(len(x) for *_, x in pieces) < 2 * PIECE else [[x] for x in pieces]
            for group in groups:
                number, start, count, lead, anchor, whole = find_runs([x for *_, x in group])
                of = np.array([i for i, *_ in group], np.int64)[number]
                start = start + np.array([k for _, k, _ in group], np.int64)[number]
                columns = [keys[0][of], keys[1][of], start, count << 16 | lead, anchor, whole]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=KEY + ["start", "shape", "anchor", "run"])

    return short_batches(docs.select("text")).mapInArrow(scan, "text_a long, text_b long, start long, shape long, anchor long, run long")


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes two suffixes have in common, up to ``LENGTH``: a binary search over hashes."""
    same, step = np.zeros(len(a), np.int64), 1 << (LENGTH.bit_length() - 1)
    while step:
        fits = same + step <= LENGTH
        longer = np.where(fits, step, 0)
        same += np.where(hashes.of(a + same, longer) == hashes.of(b + same, longer), longer, 0)
        step >>= 1
    return same


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of suffixes by ``group`` and their first ``LENGTH`` bytes: a bottom-up mergesort.

    All pairs of sorted stretches merge at once: each suffix finds its place in the neighbouring
    stretch by binary search.
    """
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1]))
    size = np.diff(np.append(first, len(order)))
    base, size = np.repeat(first, size), np.repeat(size, size)
    place, width = np.arange(len(order)) - base, 1
    while (size > width).any():
        right = place // width % 2 == 1
        other = base + np.where(right, place // width * width - width, (place // width + 1) * width)
        low, high = other.copy(), np.minimum(other + width, base + size)
        open_ = np.flatnonzero(low < high)
        high = np.maximum(low, high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            mine, its = start[order[open_]], start[order[middle]]
            same = common_extension(hashes, mine, its)
            last = np.minimum(same, LENGTH - 1)
            # Equal suffixes keep their order: those of the left stretch come first.
            after = np.where(same == LENGTH, right[open_], data[its + last] < data[mine + last])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        stretch = base + place // (2 * width) * (2 * width)
        moved = np.empty_like(order)
        moved[stretch + place % width + low - other] = order
        order, width = moved, 2 * width
    return order


def repeated_strings(texts: list[bytes], counts: np.ndarray, leads: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of repeated strings in runs that share anchors: run number, first and last string."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = PrefixHashes(data)
    of = np.repeat(np.arange(len(texts)), counts)
    k = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.append(0, np.cumsum([len(x) for x in texts]))[of] + k
    # Only strings with the same distance to the same anchor can be equal.
    _, number = np.unique(anchors, return_inverse=True)
    order = sort_suffixes(data, hashes, start, number[of] * LENGTH + leads[of] - k)
    a, b = order[:-1], order[1:]
    near = (number[of[a]] == number[of[b]]) & (leads[of[a]] - k[a] == leads[of[b]] - k[b])
    a, b = a[near], b[near]
    equal = common_extension(hashes, start[a], start[b]) == LENGTH
    a, b = a[equal], b[equal]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    proven = np.concatenate([(strings[start[a[i : i + 10_000]]] == strings[start[b[i : i + 10_000]]]).all(axis=1) for i in range(0, len(a), 10_000)] or [a == b])
    found = np.zeros(len(of) + 1, bool)
    found[a[proven]] = found[b[proven]] = True
    begins = np.flatnonzero(found[:-1] & np.append(True, ~found[:-2] | (of[1:] != of[:-1])))
    ends = np.flatnonzero(found[:-1] & np.append(~found[1:-1] | (of[1:] != of[:-1]), True))
    return of[begins], k[begins], k[ends]


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of runs that come sorted by anchor, some whole anchors at a time."""

    def result(table: pa.Table) -> pa.RecordBatch:
        anchor, run, shape = (table.column(c).to_numpy() for c in RUN)
        number, first, last = repeated_strings(table.column("bytes").to_pylist(), shape >> 16, shape & 0xFFFF, anchor)
        columns = [anchor[number], run[number], shape[number], first, last]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=RUN + ["first", "last"])

    held = None
    for batch in slices(batches, "bytes", WINDOW_BYTES):
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        anchor = held.column("anchor").to_numpy()
        done = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if held.nbytes > WINDOW_BYTES and done:
            yield result(held.slice(0, done))
            held = held.slice(done)
    if held is not None and held.num_rows:
        yield result(held)


def cut_runs(part: pa.RecordBatch) -> list[tuple]:
    """The ``wanted`` runs of some texts: anchor, hash, shape and bytes of each."""
    import zstandard

    rows = []
    for packed, wanted in zip(part.column("packed").to_pylist(), part.column("wanted").to_pylist()):
        text = zstandard.decompress(packed) if packed else b""
        rows += [(x["anchor"], x["run"], x["shape"], text[x["start"] : x["start"] + (x["shape"] >> 16) + LENGTH - 1]) for x in wanted]
    return rows


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run."""
    for part in slices(batches, "packed"):
        if rows := cut_runs(part):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=RUN + ["bytes"])


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of each wanted run: its number in the run and the hashes of its whole and of its first half."""
    for part in slices(batches, "packed", WINDOW_BYTES >> 4):
        rows = cut_runs(part)
        for i in range(0, len(rows), MOST_RUNS):
            *run, texts = zip(*rows[i : i + MOST_RUNS])
            run = [np.array(x, np.int64) for x in run]
            hashes = PrefixHashes(np.frombuffer(b"".join(texts), np.uint8))
            counts = run[2] >> 16
            of = np.repeat(np.arange(len(texts)), counts)
            k = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = np.append(0, np.cumsum([len(x) for x in texts]))[of] + k
            columns = [x[of] for x in run] + [k] + [mixed(hashes.of(start, n)).view(np.int64) for n in (LENGTH, LENGTH // 2)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=RUN + ["k", "whole", "half"])


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each text and the text itself compressed, for the way to other machines."""

    def compute(part):
        import zstandard

        texts = [x.encode() for x in texts_of(part.column("text"))]
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return [pa.array(x) for x in text_keys(texts)] + [pa.array([squeeze(x) if x else b"" for x in texts], pa.binary())]

    return append(docs, "text", "text_a long, text_b long, packed binary", compute).drop("text")


def cut_from(docs: DataFrame, kinds: DataFrame, cut, columns: str) -> DataFrame:
    """What ``cut`` makes of the runs in ``kinds``, each taken from one of the texts that hold it."""
    wanted = kinds.groupBy(F.col("at.text_a").alias("text_a"), F.col("at.text_b").alias("text_b")).agg(
        F.collect_list(F.struct("anchor", "run", "shape", "at.start")).alias("wanted")
    )
    return packed_texts(docs.select("text")).join(wanted, KEY).mapInArrow(cut, "anchor long, run long, shape long, " + columns)


def repeats_by_hash(strings: DataFrame) -> DataFrame:
    """Stretches of repeated strings (``RUN, first, last``) among the single strings of runs.

    A string is repeated if two different runs hold its hashes. A copy of a text gives the same run again, which doesn't count.
    """
    place, string = F.struct(*RUN, "k"), ["anchor", "whole", "half"]
    again = strings.groupBy(*string).agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one <> other")
    again = again.select(*[F.col(c).alias(f"{c}_again") for c in string])
    same = [F.col(c) == F.col(f"{c}_again") for c in string]
    mine, its = [F.col(c) for c in string], [F.col(f"{c}_again") for c in string]
    found = spread_hot_keys(strings, again, mine, its, same[0] & same[1] & same[2], "left_semi")
    # A run has at most LENGTH - ANCHOR + 1 strings.
    found = found.groupBy(*RUN).agg(F.sort_array(F.collect_set("k")).alias("ks"))
    edge = lambda step: F.filter("ks", lambda k: ~F.array_contains("ks", k + step))
    return found.select(*RUN, F.inline(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))))


def repeats(docs: DataFrame) -> DataFrame:
    """For each distinct text with repeated bytes, its key and ``spans``: the ``(start, stop)`` of repeats."""
    found = runs(docs)
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = saved(found.join(again, "anchor", "left_semi"), "shared-runs")
    kinds = saved(
        shared.groupBy(*RUN).agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "start")).alias("at")), "kinds-of-runs"
    )
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    few = per_anchor.where((F.col("kinds") > 1) & (F.col("kinds") <= MOST_RUNS)).select("anchor")
    many = per_anchor.where(F.col("kinds") > MOST_RUNS).select("anchor")
    texts = cut_from(docs, kinds.join(few, "anchor", "left_semi"), whole_runs, "bytes binary")
    texts = texts.groupBy(*RUN).agg(F.any_value("bytes").alias("bytes"))
    repeated = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare_runs, "anchor long, run long, shape long, first long, last long"
    )
    if not many.isEmpty():
        crowded = kinds.join(many, "anchor", "left_semi")
        strings = saved(cut_from(docs, crowded, single_strings, "k long, whole long, half long"), "strings-of-common-anchors")
        repeated = repeated.unionByName(repeats_by_hash(strings))
    wholly = kinds.where("n > 1").select(*RUN, F.lit(0).cast("long").alias("first"), (F.shiftright("shape", 16) - 1).alias("last"))
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("stop"))
    return shared.join(repeated.unionByName(wholly), RUN).groupBy(*KEY).agg(F.collect_set(span).alias("spans"))


def merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one each, in order."""
    merged: list[list[int]] = []
    for start, stop in sorted((x["start"], x["stop"]) for x in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(stop, merged[-1][1])
        else:
            merged.append([start, stop])
    return [(a, b) for a, b in merged]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without the repeated bytes of its ``text``.

    ``kept`` holds the bytes that are left, ``removed`` the ``(start, stop)`` of each stretch that went,
    in bytes, and ``n_bytes`` the length before. Texts are compared as UTF-8; cuts can fall inside
    a character. Every copy of a passage goes, and repeated rows are copies of each other. A null
    text is empty, all other columns pass through, input columns with the added names are
    replaced, and an empty table gives no rows.
    """
    import zstandard

    added = "kept binary, removed array<struct<start: long, stop: long>>, n_bytes long"

    def compute(part):
        kept, removed, sizes = [], [], []
        for packed, spans in zip(part.column("packed").to_pylist(), part.column("spans").to_pylist()):
            text, gone = zstandard.decompress(packed) if packed else b"", merge(spans)
            edges = [0, *(x for pair in gone for x in pair), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in gone])
            sizes.append(len(text))
        where = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return [pa.array(kept, pa.binary()), pa.array(removed, where), pa.array(sizes, pa.int64())]

    # Numbers stand for the names of the other columns meanwhile, so that none clashes with a name used here.
    others = [c for c in docs.columns if c.lower() not in ("text", "kept", "removed", "n_bytes")]
    numbered = docs.select("text", *[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(others)])
    done = append(packed_texts(numbered).join(repeats(docs), KEY, "left"), "packed", added, compute)
    return done.select(*[F.col(str(i)).alias(c) for i, c in enumerate(others)], "kept", "removed", "n_bytes")

"""Pack tokenised documents into as few fixed-length training sequences as possible.

Every document becomes its token ids and one closing id. Only documents longer than a sequence are
cut: into full pieces, with the shorter rest first. The pieces are then packed by length alone, so
the plan needs no more than the number of pieces of each length:

1. Pieces over a third of a sequence share one at most two at a time. Going from the longest
   down, each takes the longest partner that still fits.
2. Shorter pieces, again from the longest down, go where the smallest gap still holds them.

All pieces of a length are alike to the plan, which therefore handles them as one count. It is
small (a few rows per length), covers the whole corpus at once and does not depend on how the
rows are partitioned.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.frames import saved, short_batches, slices, texts_of
from cadenza.shipping import ship

ship(__name__)

# How byte-level BPE splits a text into the words that it encodes one by one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(model: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE file as bytes and their ids, which are in merge order.

    Such files write each byte as one printable character: those that print as themselves, the
    others as the characters from 256 on.
    """
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in prints]
    byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocabulary = json.loads(model)["model"]["vocab"]
    return {bytes(map(byte.__getitem__, x)): i for x, i in vocabulary.items() if all(c in byte for c in x)}


def encoder(model: str):
    """A function that gives a text's token ids; a special token spelled out in a text gets its own id."""
    import tiktoken

    special = {x["content"]: x["id"] for x in json.loads(model).get("added_tokens", [])}
    ranks = {word: i for word, i in merge_ranks(model).items() if word.decode("utf-8", "replace") not in special}
    coder = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return partial(coder.encode_to_numpy, allowed_special="all")


def token_pieces(docs: DataFrame, model: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``task`` and ``rank`` number the pieces of one length within the task that made them.
    """
    end = int(end_id).to_bytes(4, "little")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"

    def run(batches):
        encode, seen, task = encoder(model), Counter(), TaskContext.get().partitionId()
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part.column("text"))):
                ids = encode(text).astype("<u4").tobytes() + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    cut = ids[4 * a : 4 * b]
                    row = (doc_id, k, a, b - a, zlib.crc32(cut), task, seen[b - a])
                    rows.append(row + (np.frombuffer(cut, "<u4").astype("i4"),) if keep_ids else row)
                    seen[b - a] += 1
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.list_(pa.int32())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x), t) for x, t in zip(zip(*rows), types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"][: len(rows[0])],
                )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return short_batches(source).mapInArrow(run, schema + (", ids array<int>" if keep_ids else ""))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences that hold ``counts`` pieces by length: (number of such sequences, [(length, times)])."""
    left = defaultdict(int, counts)
    by_gap: dict[int, list] = defaultdict(list)

    def add(number, parts):
        by_gap[capacity - sum(n * times for n, times in parts)].append((number, parts))

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for n in large:
        for partner in (m for m in large if m <= min(n, capacity - n)):
            pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
            if pairs:
                left[n] -= pairs
                left[partner] -= pairs
                add(pairs, [(n, 2)] if partner == n else [(n, 1), (partner, 1)])
        if left[n]:
            add(left[n], [(n, 1)])
    for n in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        for gap in range(n, capacity):
            fits = gap // n
            while left[n] and by_gap[gap]:
                number, parts = by_gap[gap].pop()
                full = min(number, left[n] // fits)
                rest = left[n] - full * fits if full < number else 0
                left[n] -= full * fits + rest
                for some, times in ((full, fits), (1 if rest else 0, rest), (number - full - bool(rest), 0)):
                    if some:
                        add(some, parts + [(n, times)] if times else parts)
        fits = capacity // n
        full, rest = divmod(left[n], fits)
        if full:
            add(full, [(n, fits)])
        if rest:
            add(1, [(n, rest)])
    return [group for gap in sorted(by_gap) for group in by_gap[gap]]


def places(plan: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length the ranks that a group of sequences takes: (length, from, to, sequence, times, offset)."""
    rows, taken, sequence = [], Counter(), 0
    for number, parts in plan:
        offset = 0
        for n, times in parts:
            rows.append((n, taken[n], taken[n] + number * times, sequence, times, offset))
            taken[n] += number * times
            offset += n * times
        sequence += number
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that the driver can read. The result has one
    row per piece: ``doc_id, piece`` (from 0), ``start`` (ids of the document before it),
    ``length, ids_crc32, sequence_id, offset``, and the token ``ids`` themselves with ``keep_ids``.

    A null or empty text is its closing id alone. Repeated rows are packed as often as they occur,
    a null ``doc_id`` stays null, other columns are ignored and an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        pieces = saved(token_pieces(docs, file.read(), capacity, end_id, keep_ids), "token-pieces")
    tasks = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    # One row per length, so at most `capacity` rows.
    counts = {r.length: r.pieces for r in tasks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    plan = docs.sparkSession.createDataFrame(
        places(plan_sequences(counts, capacity)),
        "length long, first long, last long, sequence long, times long, place long",
    )
    ranked = pieces.join(tasks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("rank"))
    here = F.col("rank") - F.col("first")
    placed = ranked.join(
        F.broadcast(plan), (ranked.length == plan.length) & (ranked["rank"] >= plan["first"]) & (ranked["rank"] < plan["last"])
    ).drop(plan.length)
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(here / F.col("times"))).alias("sequence_id"),
        (F.col("place") + here % F.col("times") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )

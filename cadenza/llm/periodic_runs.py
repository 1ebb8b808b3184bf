"""Find stretches of words that repeat with a period, and collapse each to its first period.

A run of period q agrees with itself q words further on, so it holds neighbouring points of the grid
0, q, 2q, ... whose words are equal. Those points are few; from each, the longest common extension of the
texts q words apart, forwards and backwards, gives the whole run.

Extensions come from a difference cover: of every 16 positions, five are sampled, chosen so that any two
positions reach samples together within 16 steps. Only sampled suffixes are sorted. Two positions are
compared word by word up to those samples, and a range minimum over the common prefixes of neighbours in
the sorted order answers the rest. This takes the same time for long repeats as for short ones.

All documents of a slice go through these steps as one array, with a different separator after each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import append
from cadenza.shipping import ship

ship(__name__)

# Positions modulo PERIOD that are sampled; their differences give every number below PERIOD.
PERIOD, COVER = 16, (0, 1, 2, 5, 8)
POINTS = 1 << 21  # grid points looked at together
RUN = "struct<start: long, length: long, period: long>"


class CommonExtensions:
    """Longest common extensions to the right between any two positions of an array of numbers from 1 up.

    The last number must occur once.
    """

    def __init__(self, words: np.ndarray):
        self.n, sampled = len(words), np.isin(np.arange(PERIOD), COVER)
        self.words = np.concatenate([words, np.zeros(2 * PERIOD, words.dtype)])
        both = sampled[(np.arange(PERIOD)[:, None, None] + np.arange(PERIOD)) % PERIOD]
        both = both & sampled[(np.arange(PERIOD)[None, :, None] + np.arange(PERIOD)) % PERIOD]
        self.steps = both.argmax(axis=2)  # until both positions, by their remainders, are samples
        self.at = np.flatnonzero(sampled[np.arange(self.n) % PERIOD])
        self.sample = np.full(self.n + 1, -1)
        self.sample[self.at] = np.arange(len(self.at))
        self.sort()

    def sort(self) -> None:
        """Rank the sampled suffixes, by 16 words and then by twice as many each time."""
        keys, width = [], 63 // int(self.words.max()).bit_length()
        for first in range(0, PERIOD, width):
            key = np.zeros(len(self.at), np.int64)
            for k in range(first, min(first + width, PERIOD)):
                key = key * (int(self.words.max()) + 1) + self.words[self.at + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
        levels, length = [self.ranks(order, differs)], PERIOD
        while levels[-1].max(initial=0) + 1 < len(self.at):
            rank = levels[-1]
            key = rank * (len(rank) + 1) + self.later(rank, length) + 1
            order = np.argsort(key, kind="stable")
            levels.append(self.ranks(order, key[order][1:] != key[order][:-1]))
            length *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        # Common prefixes of neighbours: as many words as still rank equal, from the longest level down.
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for rank in levels[-2::-1]:
            length //= 2
            same = np.flatnonzero((a >= 0) & (b >= 0) & (rank[a] == rank[b]))
            common[same] += length
            a[same], b[same] = self.moved(a[same], length), self.moved(b[same], length)
        common += self.compare(self.at[order[:-1]] + common, self.at[order[1:]] + common, np.full(len(a), PERIOD))
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def ranks(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        rank = np.zeros(len(order), np.int64)
        rank[order[1:]] = np.cumsum(differs)
        return rank

    def moved(self, sample: np.ndarray, length: int) -> np.ndarray:
        """The samples ``length`` words after the given ones, or -1 beyond the end."""
        return self.sample[np.minimum(self.at[sample] + length, self.n)]

    def later(self, rank: np.ndarray, length: int) -> np.ndarray:
        then = self.moved(np.arange(len(rank)), length)
        return np.where(then >= 0, rank[then], -1)

    def compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most`` (at most ``PERIOD``)."""
        equal, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(int(most.max(initial=0))):
            left = left[(most[left] > step) & (self.words[a[left] + step] == self.words[b[left] + step])]
            equal[left] += 1
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal, for different positions ``a`` and ``b``."""
        steps = self.steps[a % PERIOD, b % PERIOD]
        equal = self.compare(a, b, steps)
        far = np.flatnonzero((equal == steps) & (np.maximum(a, b) + steps < self.n))
        ranks = [self.rank[self.sample[x[far] + steps[far]]] for x in (a, b)]
        first, last = np.minimum(*ranks), np.maximum(*ranks)
        power = np.frexp(last - first)[1] - 1
        for k in np.unique(power):
            some = power == k
            equal[far[some]] += np.minimum(self.least[k][first[some]], self.least[k][last[some] - (1 << k)])
        return equal


def grid(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points of every document and period from which ``times`` periods begin with one word: (positions, periods)."""
    periods = sizes // times
    doc = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[doc] - 1) // period - times + 2
    ends, found = np.cumsum(points), []
    first = 0
    while first < len(doc):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - points[first] + POINTS, "right")))
        count, q = points[first:last], period[first:last]
        step = np.repeat(q, count)
        at = np.repeat(starts[doc[first:last]], count) + (np.arange(len(step)) - np.repeat(np.cumsum(count) - count, count)) * step
        for k in range(1, times):
            same = words[at] == words[at + k * step]
            at, step = at[same], step[same]
        found.append((at, step))
        first = last
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))


def find_runs(words: np.ndarray, sizes: np.ndarray, times: int, least: int) -> np.ndarray:
    """Every run of documents that lie one after the other in ``words`` (numbers from 0 up).

    Rows are ``document, start, length, period``, by document, start and period.
    """
    # A separator before, between and after the documents, each a number of its own.
    starts = np.cumsum(sizes + 1) - sizes
    text = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)
    own = np.ones(len(text), bool)
    own[np.append(0, starts + sizes)] = False
    text[own] = words + 1
    text[~own] = int(words.max(initial=0)) + 2 + np.arange(len(sizes) + 1)
    at, period = grid(text, starts, sizes, times)
    if not len(at):
        return np.zeros((0, 4), np.int64)
    # Only documents with such points are sorted.
    doc = np.searchsorted(starts, at, "right") - 1
    used = np.unique(doc)
    kept = np.concatenate([[0], *(np.arange(starts[d], starts[d] + sizes[d] + 1) for d in used)])
    moved = np.cumsum(sizes[used] + 1) - sizes[used]
    at += moved[np.searchsorted(used, doc)] - starts[doc]
    part = text[kept]
    forward, backward, n = CommonExtensions(part), CommonExtensions(part[::-1]), len(part)
    found = []
    for i in range(0, len(at), POINTS):
        a, q = at[i : i + POINTS], period[i : i + POINTS]
        start = a - backward(n - a, n - a - q)
        length = a + q + forward(a, a + q) - start
        long = length >= np.maximum(least, times * q)
        found.append(np.unique(np.stack([start[long], length[long], q[long]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch with a multiple of its period comes after it.
    first = np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]
    runs = runs[first]
    doc = np.searchsorted(moved, runs[:, 0], "right") - 1
    runs = np.column_stack([used[doc], runs[:, 0] - moved[doc], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and how many each text has; null counts as empty."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words, edges = lists.flatten(), np.asarray(lists.offsets)
    real = pc.not_equal(words, "")
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    return words.filter(real), np.diff(before[edges - edges[0]])


def collapse_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with ``runs``, ``n_words`` and ``collapsed`` (the text without the repeats) added.

    Words are separated by ASCII white space. A run is a stretch of consecutive words, of at least ``least``
    words and ``times`` periods, that is equal to itself one period further on and that neither neighbouring
    word continues; its period is the smallest there is. ``runs`` lists them as word number, number
    of words and period, by start and period. ``collapsed`` joins by single spaces the words that are in no run
    or in the first period of each run that holds them.

    A null or empty text has no words. Every row is looked at alone, so repeated rows, ids and other columns
    don't matter; columns named like an added one are replaced.
    """

    def compute(part: pa.RecordBatch) -> list:
        words, sizes = words_of(part.column("text"))
        numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        runs = find_runs(numbers, sizes, times, least)
        first = np.cumsum(sizes) - sizes
        begin, change = first[runs[:, 0]] + runs[:, 1], np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, begin + runs[:, 3], 1)
        np.add.at(change, begin + runs[:, 2], -1)
        kept = np.cumsum(change)[:-1] == 0
        edges = np.append(0, np.cumsum(kept))[np.append(first, len(numbers))]
        lines = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words.filter(pa.array(kept)))
        fields = pa.StructArray.from_arrays([pa.array(x) for x in runs[:, 1:].T], ["start", "length", "period"])
        counts = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(counts), fields), pa.array(sizes), pc.binary_join(lines, " ")]

    return append(docs, "text", f"runs array<{RUN}>, n_words long, collapsed string", compute)


def summarise(collapsed: DataFrame) -> DataFrame:
    """One line per row of ``collapse_runs``: its most repetitive run and hashes of all runs and of the text left.

    The run with the greatest length in periods comes first, then the earliest, then the shortest period.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best.getField(c).alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best.getField("length") / best.getField("period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

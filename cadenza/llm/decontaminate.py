"""Find benchmark items inside training texts.

The items are indexed by BM25, each item's scores scaled so that a passage with all its words gets 1. Every
text is read in overlapping passages, and each passage is a query. For
most passages a few words of each item, mostly rare ones, already tell that no item can reach the
threshold. For the others, block-max WAND walks the posting lists: it skips items, and whole blocks
of items, whose best possible score stays below the threshold. A found item counts as leaked if the passage holds
most of the five-word strings of its question and of its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import append, saved, texts_of
from cadenza.shipping import ship

ship(__name__)

SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b
THRESHOLD, OVERLAP = 0.6, 0.7
BLOCK = 32  # postings that share a maximum
GRAM = 5
REST = 0.45  # what the words that don't tell may be worth
SEEN = 300  # texts that tell a task which words are usual
ITEMS_AT_ONCE = 50_000  # items in one index; a larger benchmark takes several passes over the texts
END = 1 << 60

split_words = re.compile(r"\w+").findall


def grams(words: list[str]) -> set[tuple[str, ...]]:
    """All strings of five words, or the whole if it is shorter."""
    return {tuple(words[i : i + GRAM]) for i in range(max(1, len(words) - GRAM + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of that sentence (none if it is the only one)."""
    *before, last = re.split(r"(?<=[.?!:])\s+|\n+", text.strip().lower())
    return (split_words(" ".join(before)), split_words(last)) if before else (split_words(last), [])


class Index:
    """Posting lists of benchmark items, with the largest share of each block of postings."""

    def __init__(self, items: list[tuple[int, str]], seen: dict[str, int], number: int, mean: float, longest: int):
        """``seen`` tells how many of all ``number`` items have each word, and ``mean`` and ``longest`` how many words they have.

        An index of some of the items only thus scores them as one of all items would.
        """
        self.items = [(i, *map(grams, question_and_answer(text))) for i, text in items]
        counts = [Counter(split_words(text.lower())) for _, text in items]
        self.longest = longest
        lists = defaultdict(list)
        self.shares: list[dict[str, float]] = []
        for i, c in enumerate(counts):
            norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * c.total() / mean)
            weight = {w: log(1 + (number - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (SATURATION + 1) / (n + norm) for w, n in c.items()}
            total = sum(weight.values())
            self.shares.append({w: x / total for w, x in weight.items()})
            for w, share in self.shares[-1].items():
                lists[w].append((i, share))
        self.lists = {}
        for w, postings in lists.items():
            numbers, shares = zip(*postings)
            tops = [max(shares[k : k + BLOCK]) for k in range(0, len(shares), BLOCK)]
            self.lists[w] = (numbers, shares, tops, max(tops))

    def telling(self, texts: list[str]) -> dict[str, list[tuple[int, float]]]:
        """Words that tell cheaply whether a passage can reach the threshold, each with (item, part).

        For each item they are the rarest in ``texts`` for their share of its score, until the rest of its
        words is worth ``REST``. The parts found in a passage must add up to 1, or the item stays below the
        threshold even with all the rest. Another choice costs time but finds the same.
        """
        usual, chosen = Counter(w for x in texts for w in split_words(x.lower())), defaultdict(list)
        for i, shares in enumerate(self.shares):
            left, own = 1.0, []
            for w in sorted(shares, key=lambda w: ((usual[w] + 0.1) / shares[w], w)):
                if left <= REST:
                    break
                own.append(w)
                left -= shares[w]
            for w in own:
                chosen[w].append((i, shares[w] / (THRESHOLD - 1e-9 - max(left, 0.0))))
        return dict(chosen)

    def search(self, words: set[str]) -> list[tuple[int, float]]:
        """Numbers and scores of all items that reach the threshold for a passage with these words."""
        found = []
        cursors = [[x[0][0], 0, x] for w in words if (x := self.lists.get(w))]  # current item, place, list
        while cursors:
            cursors.sort(key=lambda c: c[0])
            best, pivot = 0.0, None
            for k, (number, _, x) in enumerate(cursors):
                best += x[3]
                if best >= THRESHOLD - 1e-9:
                    pivot = number
                    break
            if pivot is None:
                break
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            near = cursors[: k + 1]
            # The blocks in which the pivot lies, or would lie, bound its score more closely.
            places = [bisect_left(x[0], pivot, place) for _, place, x in near]
            tops = [x[2][p // BLOCK] if p < len(x[0]) else 0.0 for p, (_, _, x) in zip(places, near)]
            to = pivot + 1
            if sum(tops) >= THRESHOLD - 1e-9:
                score = sum(x[1][p] for p, (_, _, x) in zip(places, near) if p < len(x[0]) and x[0][p] == pivot)
                if score >= THRESHOLD - 1e-9:
                    found.append((pivot, score))
            else:
                ends = [x[0][min(p // BLOCK * BLOCK + BLOCK, len(x[0])) - 1] + 1 for p, (_, _, x) in zip(places, near) if p < len(x[0])]
                following = cursors[k + 1][0] if k + 1 < len(cursors) else END
                to = max(to, min([following, *ends]))
            for cursor in near:
                numbers = cursor[2][0]
                cursor[1] = bisect_left(numbers, to, cursor[1])
                cursor[0] = numbers[cursor[1]] if cursor[1] < len(numbers) else END
            cursors = [c for c in cursors if c[0] < END]
        return found

    def leaks(self, text: str, telling: dict[str, list[tuple[int, float]]]) -> list[dict]:
        """The items that ``text`` holds, each with its best passage's score and overlaps."""
        words = split_words(text.lower())
        step = self.longest  # a passage is two steps long, so any item lies in one
        parts: dict[tuple[int, int], float] = defaultdict(float)
        for place, word in enumerate(words):
            if word in telling:
                for item, part in telling[word]:
                    parts[item, place // step] += part
        passages = set()
        for (item, k), part in parts.items():
            if part + parts.get((item, k + 1), 0.0) >= 1:
                passages.add(k)
            if k and part + parts.get((item, k - 1), 0.0) >= 1:
                passages.add(k - 1)
        found: dict[int, dict] = {}
        for k in sorted(passages):
            passage = words[k * step : (k + 2) * step]
            held = None
            for number, score in self.search(set(passage)):
                held = held if held is not None else {g for n in range(1, GRAM + 1) for g in zip(*(passage[i:] for i in range(n)))}
                item, *parts = self.items[number]
                shares = [len(p & held) / len(p) if p else 1.0 for p in parts]
                if min(shares) >= OVERLAP and score > found.get(number, {"score": 0})["score"]:
                    found[number] = {"item_id": item, "score": score, "question_overlap": shares[0], "answer_overlap": shares[1]}
        return list(found.values())


LEAK = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (``item_id, text``) that each ``text`` holds.

    A leak has ``item_id, score`` (1 if a passage has all the item's words) and the shares of the
    question's and the answer's five-word strings found. Items without words and null texts match
    nothing, repeated items are found each, other columns pass through, a ``leaks`` column of the
    input is replaced, and an empty table on either side gives no leaks.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    words = append(items, "text", "words array<string>", lambda part: [pa.array([split_words(x.lower()) for x in texts_of(part.column("text"))], pa.list_(pa.string()))])
    items = saved(words.where("size(words) > 0").withColumn("part_key", F.xxhash64("item_id", "text")), "benchmark-items")
    number, mean, longest = items.agg(F.count("*"), F.coalesce(F.avg(F.size("words")), F.lit(1.0)), F.coalesce(F.max(F.size("words")), F.lit(1))).first()
    parts = max(1, -(-number // ITEMS_AT_ONCE))
    each = lambda some: some.select(F.explode(F.array_distinct("words")).alias("word"))
    seen = each(items).groupBy("word").agg(F.count("*").alias("n"))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))

    def search(docs: DataFrame, index: Index, name: str) -> DataFrame:
        telling: list[dict] = []  # chosen anew in each task

        def compute(batch):
            texts = texts_of(batch.column("text"))
            if not telling:
                telling.append(index.telling(texts[:SEEN]))
            return [pa.array([index.leaks(x, telling[0]) for x in texts], kind)]

        return append(docs, "text", f"{name} array<{LEAK}>", compute)

    docs, names = docs.drop("leaks"), []
    for k in range(parts):
        some = items.where(F.pmod("part_key", F.lit(parts)) == k)
        own = seen if parts == 1 else seen.join(each(some).distinct(), "word")
        rows = some.orderBy("item_id", "text").select("item_id", "text").collect()
        index = Index([(r.item_id, r.text) for r in rows], dict(map(tuple, own.collect())), number, mean, longest)
        names.append(f"_leaks_{k}")
        docs = search(docs, index, names[-1])
    return docs.withColumn("leaks", F.concat(*names)).drop(*names)

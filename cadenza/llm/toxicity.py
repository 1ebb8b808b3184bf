"""Tag toxic words with a linear-chain conditional random field and score whole texts by them.

Training has labelled texts, not labelled words. A word counts as toxic if it stands in a toxic text and it,
or its beginning, occurs in toxic texts far more often than chance allows. On these labels the
field learns a weight for each word and word beginning and for each change between plain and toxic. Forward-backward
marginals then give every word of a text its chance of being toxic in context. A text's score is a
logistic function of their sum and their maximum, fitted to the text labels.

The model is small and trained on the driver, from a bounded sample of labelled texts; it is then
applied to every text in full.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm import ngram_join
from cadenza.llm.frames import append, texts_of
from cadenza.shipping import ship

ship(__name__)

SAMPLE = 4000  # labelled texts to train on, at most
SAMPLE_BYTES = 64 << 20
FIELD_WORDS = 250_000  # about so many of their words fit the field, half from toxic texts
BEGINNINGS = (4, 5, 6)
ROUNDS, RATE, PENALTY = 30, 1.0, 1e-3
REMEMBERED = 400_000

split_words = re.compile(r"\w+").findall


class Model(NamedTuple):
    weights: dict[str, float]  # of words and beginnings, for toxic against plain
    bias: float
    change: np.ndarray  # log-potentials from plain and toxic (rows) to plain and toxic
    start: np.ndarray
    fit: np.ndarray  # of the text score: constant, sum, maximum


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) >= n)]


def running_products(steps: np.ndarray) -> np.ndarray:
    """``(1, 0)`` times the first, the first two, ... of many 2 x 2 matrices, each scaled to sum 1.

    The chain is cut into about as many stretches as each has steps, which then advance together.
    """
    n = len(steps)
    width = max(1, int(n**0.5))
    rows = -(-n // width)
    full = np.zeros((rows * width, 2, 2))
    full[:n], full[n:] = steps, np.eye(2)
    full = full.reshape(rows, width, 2, 2)
    done = np.empty_like(full)
    done[:, 0] = full[:, 0]
    for k in range(1, width):
        a, b = done[:, k - 1], full[:, k]
        product = a[:, :, :1] * b[:, None, 0] + a[:, :, 1:] * b[:, None, 1]
        done[:, k] = product / product.sum(axis=(1, 2), keepdims=True)
    before = np.empty((rows, 2))
    vector = np.array([1.0, 0.0])
    for r in range(rows):
        before[r] = vector
        vector = vector @ done[r, -1]
        vector = vector / vector.sum()
    out = (before[:, None, :1] * done[:, :, 0] + before[:, None, 1:] * done[:, :, 1]).reshape(-1, 2)[:n]
    return out / out.sum(axis=1, keepdims=True)


def forward_backward(emission: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray):
    """The chance of toxic at each word, the expected changes between states and the expected starts.

    ``emission`` is each word's log-potential for toxic; ``first`` marks where texts begin.
    """
    both = np.stack([np.zeros(len(emission)), np.clip(emission, -30, 30)], axis=1)
    steps = np.exp(np.where(first[:, None, None], start[None, None], change[None]) + both[:, None])
    ahead = running_products(steps)
    back = np.full((len(steps), 2), 0.5)
    back[:-1] = running_products(np.concatenate([np.ones((1, 2, 2)), steps[:0:-1].transpose(0, 2, 1)]))[1:][::-1] if len(steps) > 1 else 0.5
    states = ahead * back
    states /= states.sum(axis=1, keepdims=True)
    pairs = ahead[:-1, :, None] * steps[1:] * back[1:, None]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return states[:, 1], pairs[~first[1:]].sum(axis=0), states[first].sum(axis=0)


def word_features(text: str) -> set[str]:
    return {f for w in set(split_words(text.lower())) for f in features(w)}


def toxic_words(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Features whose share of toxic texts would be chance with less than 1 in 20, over all features."""
    usual = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
    bad = Counter(f for text, label in zip(texts, toxic) if label for f in word_features(text))
    least = log(20 * max(1, len(bad)))
    bad = {f: n for f, n in bad.items() if n * log(1 / usual) > least}  # others are too rare to tell
    seen, found = Counter(f for text in texts for f in word_features(text) if f in bad), set()
    for f, n in bad.items():
        share = min(n / seen[f], 1 - 1e-9)
        surprise = seen[f] * (share * log(share / usual) + (1 - share) * log((1 - share) / (1 - usual)))
        if share > max(0.8, usual) and surprise > least:
            found.add(f)
    return found


def without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """Leave out near copies of earlier texts, judged by all their words: copies would make chance look like a rule."""
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        first.setdefault(ngram_join.normal(text), i)
    stay = set(first.values())
    different, sets, buckets = [x for x in first if x], [], []
    for k in range(0, len(different), 100):
        part = different[k : k + 100]
        hashes, begin = ngram_join.shingles(part)
        sets += map(np.unique, np.split(hashes, begin[1:]))
        buckets += ngram_join.buckets(ngram_join.signatures(hashes, begin)).tolist()
    kinds, flat = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_inverse=True)
    sets = np.split(flat, np.cumsum([len(x) for x in sets])[:-1]) if sets else []
    marked, met = np.zeros(len(kinds), bool), {}
    for i, (words, own) in enumerate(zip(different, sets)):
        marked[own] = True
        for j in {j for b in buckets[i] for j in met.get(b, ())}:
            both = np.count_nonzero(marked[sets[j]])
            if both >= ngram_join.THRESHOLD * (len(own) + len(sets[j]) - both):
                stay.discard(first[words])
                break
        marked[own] = False
        for b in buckets[i]:
            met.setdefault(b, []).append(i)
    return [texts[i] for i in sorted(stay)], [labels[i] for i in sorted(stay)]


def train(texts: list[str], labels: list[int]) -> Model:
    """Fit the field and the text score to labelled texts."""
    texts, labels = without_copies(texts, labels)
    toxic = np.array(labels, bool)
    known = toxic_words(texts, toxic)
    words: list[list[str]] = []
    marked: list[np.ndarray] = []
    for kind in (True, False):
        so_far = 0
        for text in (t for t, x in zip(texts, toxic) if x == kind):
            own = split_words(text.lower())
            marks = np.array([kind and not known.isdisjoint(features(w)) for w in own], bool)
            # A toxic text without a toxic word can't say which words are plain.
            if own and marks.any() == kind and so_far < FIELD_WORDS / 2:
                words.append(own)
                marked.append(marks)
                so_far += len(own)
    model = Model({}, -4.0, np.zeros((2, 2)), np.zeros(2), np.zeros(3))
    if any(m.any() for m in marked):
        number: dict[str, int] = {}
        for own, marks in zip(words, marked):
            for k in np.flatnonzero(marks):
                for f in features(own[k]):
                    number.setdefault(f, len(number))
        flat = [w for own in words for w in own]
        none = len(number)
        table = {w: ([number.get(f, none) for f in features(w)] + [none] * len(BEGINNINGS))[: len(BEGINNINGS) + 1] for w in set(flat)}
        first = np.zeros(len(flat), bool)
        first[np.cumsum([0] + [len(own) for own in words[:-1]])] = True
        model = fit_field(np.array([table[w] for w in flat]), np.concatenate(marked).astype(float), first, list(number))
    tagger = Tagger(model)
    seen = [summarise(*tagger.chances([split_words(x.lower()) for x in texts[k : k + 200]])) for k in range(0, len(texts), 200)]
    return model._replace(fit=fit_scores(np.concatenate(seen or [np.zeros((0, 3))]), toxic))


def fit_field(wide: np.ndarray, truth: np.ndarray, first: np.ndarray, names: list[str]) -> Model:
    """Climb the likelihood of labelled words; steps adapt to each weight's past gradients."""
    none, state = len(names), truth.astype(int)
    inner = ~first[1:]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (state[:-1][inner], state[1:][inner]), 1)
    starts = np.bincount(state[first], minlength=2)
    size = none + 2  # the last two: no feature (always 0) and the bias
    values, past = np.zeros(size + 6), np.full(size + 6, 1e-8)
    values[none + 1] = -4.0
    for _ in range(ROUNDS):
        weights = values[:size].copy()
        weights[none] = 0
        emission = weights[wide].sum(axis=1) + weights[none + 1]
        chance, expected, begun = forward_backward(emission, first, values[size : size + 4].reshape(2, 2), values[size + 4 :])
        rest = truth - chance
        slope = np.zeros(size + 6)
        slope[:size] = np.bincount(wide.ravel(), np.repeat(rest, wide.shape[1]), minlength=size)[:size]
        slope[none], slope[none + 1] = 0, rest.sum()
        slope[size : size + 4] = (pairs - expected).ravel()
        slope[size + 4 :] = starts - begun
        slope -= PENALTY * values
        past += slope**2
        values += RATE * slope / np.sqrt(past)
    return Model(dict(zip(names, values[:none])), values[none + 1], values[size : size + 4].reshape(2, 2), values[size + 4 :], np.zeros(3))


class Tagger:
    """Applies a model, remembering the potentials of the words it has met."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def emission(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, weights, bias = self.known, self.model.weights, self.model.bias
        for w in set(words).difference(known):
            known[w] = bias + sum(weights.get(f, 0.0) for f in features(w))
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def chances(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance of being toxic, and where each text's words begin."""
        begin = np.cumsum([0] + [len(ws) for ws in texts])
        words = [w for ws in texts for w in ws]
        if not words:
            return np.zeros(0), begin
        first = np.zeros(len(words), bool)
        first[begin[:-1][np.diff(begin) > 0]] = True
        return forward_backward(self.emission(words), first, self.model.change, self.model.start)[0], begin


def summarise(chances: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each text a constant and the logarithms of the sum and the maximum of its words' chances."""
    full = np.flatnonzero(np.diff(begin) > 0)
    out = np.full((len(begin) - 1, 3), log(1e-3))
    out[:, 0] = 1
    if len(full):
        # Chances of a few per mille add up in long texts without meaning anything.
        clear = np.where(chances > 0.05, chances, 0)
        out[full, 1] = np.log(np.add.reduceat(clear, begin[full]) + 1e-3)
        out[full, 2] = np.log(np.maximum.reduceat(clear, begin[full]) + 1e-3)
    return out


def fit_scores(seen: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty; a step that would overshoot is halved."""

    def loss(fit: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(toxic, -1, 1) * (seen @ fit)).sum() + 0.05 * fit @ fit)

    fit = np.zeros(3)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(seen @ fit, -30, 30)))
        slope = seen.T @ (toxic - chance) - 0.1 * fit
        curve = (seen * (chance * (1 - chance))[:, None]).T @ seen + 0.1 * np.eye(3)
        step = np.linalg.solve(curve, slope)
        while loss(fit + step) > loss(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit + step
    return fit


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on up to ``SAMPLE`` texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) covers.

    The sample is the one with the smallest hashes of ``doc_id``. If its texts hold more than ``SAMPLE_BYTES``, the longest
    are left out, as all of them meet in one process. Rows with a null label or text don't
    count. Without a labelled toxic text every text gets the same low score.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    rows = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    size = F.octet_length("text")
    so_far = F.sum(size).over(Window.orderBy(size, "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("bytes", so_far).where(F.col("bytes") <= SAMPLE_BYTES).drop("bytes").toPandas()
    rows = rows.sort_values(["doc_id", "text", "toxic"])
    return train(rows["text"].tolist(), [int(x > 0) for x in rows["toxic"]])


def tag(docs: DataFrame, model: Model, cut: float = 0.5) -> DataFrame:
    """``docs`` with the ``score`` of each ``text`` and its ``toxic_spans``.

    ``score`` is between 0 and 1. A span ``(start, stop, chance)`` is a word, by its characters, whose
    chance of being toxic is at least ``cut``. A null or empty text scores as one without toxic
    words. Repeated rows are scored each, other columns pass through, input columns with the added
    names are replaced, and an empty table gives no rows.
    """
    taggers: list[Tagger] = []

    def compute(part):
        tagger = taggers[0] if taggers else taggers.append(Tagger(model)) or taggers[0]
        texts = texts_of(part.column("text"))
        words = [split_words(x.lower()) for x in texts]
        chances, begin = tagger.chances(words)
        scores = 1 / (1 + np.exp(-np.clip(summarise(chances, begin) @ model.fit, -30, 30)))
        spans: list[list] = [[] for _ in texts]
        hits = np.flatnonzero(chances >= cut)
        for i in np.unique(np.searchsorted(begin, hits, side="right") - 1):
            # Lower case can change the number of words only for rare characters; those texts match on it.
            source = texts[i] if len(split_words(texts[i])) == len(words[i]) else texts[i].lower()
            for found, chance in zip(re.finditer(r"\w+", source), chances[begin[i] : begin[i + 1]]):
                if chance >= cut:
                    spans[i].append({"start": found.start(), "stop": found.end(), "chance": float(chance)})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("chance", pa.float64())]))
        return [pa.array(scores), pa.array(spans, kind)]

    return append(docs, "text", "score double, toxic_spans array<struct<start: int, stop: int, chance: double>>", compute)

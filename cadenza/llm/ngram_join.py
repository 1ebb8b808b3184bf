"""Join texts whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Texts with the same words are one text from the start. For the others:

1. A text's signature is the minimum of its shingles under each of 100 hash functions. Texts that
   agree on all five values of any of 20 bands share a bucket (two texts at 0.8 do with a chance
   of 0.9997).
2. In a bucket of up to ``CROWD`` texts, all are paired. The signatures of a pair are compared step by
   step. After each step, Bayes' rule gives the chance that the pair reaches the threshold; below
   ``TOLERANCE`` the pair is dropped. The shingle sets of the remaining pairs are compared in full.
3. Larger buckets are dealt into blocks, and every two blocks meet in a task that does the same with all
   their texts. It returns a row per text, not per pair: how many texts it is similar to, and one
   that stands for its class. A pair that shares several such buckets is compared in one of them.

Links join texts into classes.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import append, discard, saved, texts_of
from cadenza.llm.rolling import PrefixHashes, mixed
from cadenza.shipping import ship

ship(__name__)

WORDS, THRESHOLD = 5, 0.8
BANDS, ROWS = 20, 5
STEP, TOLERANCE = 20, 1e-5
CROWD = 16  # texts of a bucket that are paired row by row, at most
# What one task compares of a larger bucket with as much again: texts at most, and bytes on average.
BLOCK, BLOCK_BYTES = 4096, 8 << 20
FACTORS = np.random.default_rng(4).integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
KEY = ["text_a", "text_b"]


def normal(text: str) -> bytes:
    """The words of a text in lower case, one space apart."""
    return " ".join(text.lower().split()).encode()


def word_keys(texts: list[bytes]) -> list[pa.Array]:
    """A 128-bit digest of each normal text, as two columns."""
    import xxhash

    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), ">i8").astype(np.int64).reshape(-1, 2)
    return [pa.array(both[:, 0]), pa.array(both[:, 1])]


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every five words in a row of normal, non-empty texts, and where each text's begin.

    A text of fewer words is one shingle.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.append(0, ends[:-1] + 1)
    closing = np.flatnonzero(data[ends] == 10)  # the last word of each text
    opening = np.append(0, closing[:-1] + 1)
    last = np.repeat(closing, closing - opening + 1)
    word = np.arange(len(ends))
    used = word + WORDS - 1 <= last
    used[opening] = True
    word, stop = word[used], ends[np.minimum(word + WORDS - 1, last)[used]]
    hashes = mixed(PrefixHashes(data).of(starts[word], stop - starts[word]))
    return hashes, np.searchsorted(word, opening)


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of minimum hashes for each text, given its shingles."""
    return np.stack([np.minimum.reduceat(hashes * f, begin) >> np.uint64(32) for f in FACTORS], axis=1).astype(np.uint32)


def buckets(signature: np.ndarray) -> np.ndarray:
    """A hash of each band, different for each place of the band."""
    values = signature.astype(np.uint64) * FACTORS
    return mixed(values.reshape(len(signature), BANDS, ROWS).sum(axis=2) + FACTORS[:BANDS]).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the key, signature and buckets of each text; a text without words has no buckets."""

    def compute(part):
        texts = [normal(x) for x in texts_of(part.column("text"))]
        full = [i for i, x in enumerate(texts) if x]
        signature, bands = [b""] * len(texts), [[]] * len(texts)
        if full:
            made = signatures(*shingles([texts[i] for i in full]))
            for i, row, band in zip(full, made, buckets(made)):
                signature[i], bands[i] = row.tobytes(), band
        sizes = pa.array(map(len, texts), pa.int64())
        return [*word_keys(texts), pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64())), sizes]

    return append(docs, "text", "text_a long, text_b long, signature binary, bands array<long>, n_bytes long", compute).drop("text")


def least_matches() -> dict[int, int]:
    """After so many compared values, how many must agree for a pair to stay.

    With every similarity equally likely beforehand, the chance that it reaches the threshold after
    ``m`` of ``n`` values agreed is a binomial sum.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * THRESHOLD**i * (1 - THRESHOLD) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= TOLERANCE) for n in range(STEP, BANDS * ROWS + 1, STEP)}


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``x, band, size, bytes`` for each text key and each of its buckets that holds other texts too."""
    banded = texts.select(F.struct(*KEY).alias("x"), "n_bytes", F.explode(F.array_distinct("bands")).alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("size"), F.sum("n_bytes").alias("bytes")).where("size > 1")
    return banded.join(sizes, "band").select("x", "band", "size", "bytes")


def candidates(shared: DataFrame, crowds: DataFrame) -> DataFrame:
    """Pairs ``x, y`` of text keys that share a bucket, but none of the large ones in ``crowds`` (``x, crowds``)."""
    small = shared.where(F.col("size") <= CROWD).groupBy("band").agg(F.collect_list("x").alias("all"))
    pairs = small.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y")).where("x < y").distinct()
    for side in ("x", "y"):
        pairs = pairs.join(crowds.select(F.col("x").alias(side), F.col("crowds").alias(f"crowds_{side}")), side, "left")
    return pairs.where(~F.coalesce(F.arrays_overlap("crowds_x", "crowds_y"), F.lit(False))).select("x", "y")


def with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both their texts, as ``of_x`` and ``of_y``."""
    for side in ("x", "y"):
        pairs = pairs.join(texts.select(F.struct(*KEY).alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs.select("x", "y", "of_x", "of_y")


def likely(pairs: DataFrame) -> DataFrame:
    """Pairs that may still reach the threshold after each step through their signatures."""
    needed = least_matches()

    def prune(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for c in ("of_x", "of_y"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, least in needed.items():
                matches[left] += (x[left, n - STEP : n] == y[left, n - STEP : n]).sum(axis=1)
                left = left[matches[left] >= least]
            yield batch.select(["x", "y"]).take(pa.array(left))

    return pairs.mapInArrow(prune, pairs.select("x", "y").schema)


def proven(pairs: DataFrame) -> DataFrame:
    """Pairs whose shingle sets reach the threshold; ``of_x`` and ``of_y`` are compressed texts."""

    def compare(batches):
        import zstandard

        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_x").to_pylist(), batch.column("of_y").to_pylist()):
                a, b = (np.unique(shingles([zstandard.decompress(t)])[0]) for t in (x, y))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both >= THRESHOLD * (len(a) + len(b) - both))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(compare, pairs.select("x", "y").schema)


def compare_blocks(key: tuple, members: pa.Table) -> pa.Table:
    """Compare the texts of two blocks of a bucket, or all texts of one block with each other."""
    import zstandard

    band, one, other = (x.as_py() for x in key)
    members = members.sort_by("block")
    count = members.num_rows
    hashes, begin = shingles([zstandard.decompress(t) for t in members.column("packed").to_pylist()])
    signature, needed = signatures(hashes, begin), least_matches()
    kinds, number = np.unique(hashes, return_inverse=True)
    of = np.repeat(np.arange(count), np.diff(np.append(begin, len(hashes))))
    of, number = np.divmod(np.unique(of * len(kinds) + number), len(kinds))
    size = np.bincount(of, minlength=count)
    begin = np.cumsum(size) - size

    # Pairs that share a large bucket of a smaller number are compared there.
    crowds = members.column("crowds").to_pylist()
    places = {b: k for k, b in enumerate({b for bands in crowds for b in bands if b < band})}
    before = np.zeros((count, len(places)), bool)
    for i, bands in enumerate(crowds):
        before[i, [places[b] for b in bands if b < band]] = True

    copies = members.column("copies").to_numpy()
    partners, root = np.zeros(count, np.int64), np.arange(count)
    split = int(np.searchsorted(members.column("block").to_numpy(), one, side="right"))
    marked = np.zeros(len(kinds), np.int32)
    for i in range(split):
        low = i + 1 if one == other else split
        near = low + np.flatnonzero(~before[low:, before[i]].any(axis=1))
        matches = np.zeros(count, np.int64)
        for n, least in needed.items():
            matches[near] += (signature[near, n - STEP : n] == signature[i, n - STEP : n]).sum(axis=1)
            near = near[matches[near] >= least]
        if not len(near):
            continue
        own = number[begin[i] : begin[i] + size[i]]
        marked[own] = 1
        ends = np.cumsum(size[near])
        theirs = number[np.repeat(begin[near] - ends + size[near], size[near]) + np.arange(ends[-1])]
        both = np.add.reduceat(marked[theirs], ends - size[near])
        marked[own] = 0
        similar = near[both >= THRESHOLD * (size[i] + size[near] - both)]
        partners[i] += copies[similar].sum()
        partners[similar] += copies[i]
        joined = np.unique(root[np.append(similar, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = pa.array(np.flatnonzero(partners))
    x = members.column("x").combine_chunks()
    return pa.table({"x": x.take(linked), "y": x.take(pa.array(root)).take(linked), "partners": pa.array(partners).take(linked)})


def crowd_links(shared: DataFrame, crowds: DataFrame, texts: DataFrame, full: DataFrame) -> DataFrame:
    """``x, y, partners``: texts of large buckets, another of the same class, and how many rows they resemble.

    A text has a row for each two blocks in which it resembles others; ``partners`` add up over them.
    """
    key = F.struct(*KEY).alias("x")
    members = crowds.join(texts.select(key, "copies"), "x").join(full.select(key, "packed"), "x")
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES))
    dealt = shared.where(F.col("size") > CROWD).select("x", "band", blocks.alias("blocks"), F.pmod("x.text_a", blocks).alias("block"))
    met = dealt.join(members, "x").withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with")).drop("blocks", "with")
    kind = "struct<text_a: long, text_b: long>"
    return met.groupBy("band", "one", "other").applyInArrow(compare_blocks, f"x {kind}, y {kind}, partners long")


def normal_texts(docs: DataFrame) -> DataFrame:
    """Key and compressed normal text of each row."""

    def compute(part):
        import zstandard

        texts = [normal(x) for x in texts_of(part.column("text"))]
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return [*word_keys(texts), pa.array(map(squeeze, texts), pa.binary())]

    return append(docs.select("text"), "text", "text_a long, text_b long, packed binary", compute).drop("text")


def components(links: DataFrame) -> DataFrame:
    """``x, class`` for every end of a link: the smallest key that links lead to.

    Each round takes the smallest class among the neighbours and then that class's own class, so
    chains shorten by more than half.
    """
    edges = saved(links.unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y"))), "links-both-ways")
    classes = saved(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("class")), "classes")
    while True:
        near = edges.join(classes.select(F.col("x").alias("y"), "class"), "y").groupBy("x").agg(F.min("class").alias("near"))
        nearer = classes.join(near, "x").select("x", F.least("class", "near").alias("to"), F.col("class").alias("before"))
        ahead = classes.select(F.col("x").alias("to"), F.col("class").alias("ahead"))
        moved = saved(nearer.join(ahead, "to").select("x", F.least("to", "ahead").alias("class"), "before"), "classes")
        if moved.where("class != before").isEmpty():
            return classes
        classes = moved.drop("before")


def near_duplicates(docs: DataFrame, keys: bool = False) -> DataFrame:
    """The class of every row of ``docs`` (``doc_id, text``): ``doc_id, class_id, n_links, kept``.

    ``class_id`` is the smallest ``doc_id`` of the class and ``n_links`` the number of other rows that are
    similar to this one, copies included. ``kept`` marks the rows of that smallest ``doc_id``; a
    class has one such row, or several if the row itself repeats. A text without words, or null,
    is similar to nothing. A null ``doc_id`` counts as larger than any other. Other columns are
    ignored, and an empty table gives no rows. ``keys`` adds the key of each row's words.
    """
    rows = saved(sketch(docs.select("doc_id", "text")), "sketches")
    texts = saved(
        rows.where("size(bands) > 0")
        .groupBy(*KEY)
        .agg(F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands"), F.any_value("n_bytes").alias("n_bytes"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id")),
        "texts",
    )
    sketches, rows = rows, saved(rows.select("doc_id", *KEY, (F.size("bands") == 0).alias("alone")), "text-keys")
    discard(sketches)
    shared = saved(shared_buckets(texts), "shared-buckets")
    crowds = saved(shared.where(F.col("size") > CROWD).groupBy("x").agg(F.collect_set("band").alias("crowds")), "crowds")
    open_ = saved(likely(with_both(candidates(shared, crowds), texts, "signature")), "likely-pairs")
    ends = open_.select(F.explode(F.array("x", "y")).alias("x")).unionByName(crowds.select("x")).distinct().select("x.*")
    sketches, texts = texts, saved(texts.select(*KEY, "copies", "first_id"), "distinct-texts")
    discard(sketches)
    full = saved(normal_texts(docs).join(ends, KEY, "left_semi").dropDuplicates(KEY), "linked-texts")
    pairs = saved(proven(with_both(open_, full, "packed")), "links")
    crowded = saved(crowd_links(shared, crowds, texts, full), "crowd-links")
    discard(full, shared)
    links = pairs.unionByName(crowded.where("x != y").select("x", "y").distinct())
    both = pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y")))
    copies = texts.select(F.struct(*KEY).alias("x"), "copies", "first_id")
    partners = both.join(copies.select(F.col("x").alias("y"), "copies"), "y").select("x", F.col("copies").alias("partners"))
    partners = partners.unionByName(crowded.select("x", "partners")).groupBy("x").agg(F.sum("partners").alias("partners"))
    found = copies.join(components(links), "x", "left").join(partners, "x", "left").withColumn("class", F.coalesce("class", "x"))
    first = found.groupBy("class").agg(F.min("first_id").alias("class_id"))
    found = found.join(first, "class").select(
        "x.*", "class_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links")
    )
    alone = F.col("alone")
    return rows.join(found, KEY, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        (alone | F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"),
        *(KEY if keys else []),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that repeat both the ``doc_id`` and the words, one stays.
    """
    kept = near_duplicates(docs, keys=True).where("kept").select(F.col("doc_id").alias("_doc_id"), *KEY).distinct()
    # Numbers stand for the names of the other columns meanwhile, so that none clashes with a name used here.
    others = {c: str(i) for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    numbered = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(i) for c, i in others.items()])
    keyed = append(numbered, "text", "text_a long, text_b long", lambda part: word_keys([normal(x) for x in texts_of(part.column("text"))]))
    same = keyed["doc_id"].eqNullSafe(kept["_doc_id"]) & (keyed["text_a"] == kept["text_a"]) & (keyed["text_b"] == kept["text_b"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", *KEY]).select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])

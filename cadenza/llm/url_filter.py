"""Allow or block URLs by rules and, where no rule fits, by how their characters read.

URLs that the rules allow and URLs that they block each train a character model: the chance of a
character after the four before it, smoothed with ever shorter contexts (Witten-Bell: a context
counts for as much as it was seen, against one part for the shorter one). A URL is judged by the
difference of its log-likelihoods under both models, per character. One in ``HELD_OUT`` of the URLs
that the rules decide trains no model: these calibrate the dividing value. All of it is counting,
joining and arithmetic in DataFrame functions, over every URL that a rule decides.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import saved

ORDER = 5  # characters of the longest gram: the context and the character it predicts
BEFORE, AFTER, ANY = "\x02", "\x03", "\x04"
ALPHABET = 256
HELD_OUT = 4


class Rule(NamedTuple):
    """Allow or block the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def decide(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as ``(name, verdict)``, else null. Of equally long ones, a block wins."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "block")):
        held = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(host, path), held).otherwise(found)
    return found


def grams(text: Column) -> Column:
    """One gram for each character of ``text`` and for its end, with the characters before it."""
    framed = F.concat(F.lit(BEFORE * (ORDER - 1)), text, F.lit(AFTER))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: framed.substr(i, F.lit(ORDER)))


def gram_scores(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Log-likelihood difference (allowed less blocked) of each distinct ``gram`` in ``asked``.

    ``known`` has ``gram, allowed, blocked``: how often each gram occurs in the two kinds of URLs.
    """
    ends = F.sequence(F.lit(1), F.lit(ORDER))
    # A gram counts for each of its suffixes and, with ANY as the last character, for their contexts.
    keys = F.transform(
        ends,
        lambda n: F.struct(
            n.alias("n"),
            F.col("gram").substr(F.lit(ORDER + 1) - n, n).alias("key"),
            F.concat(F.col("gram").substr(F.lit(ORDER + 1) - n, n - 1), F.lit(ANY)).alias("context"),
        ),
    )
    counted = known.select(F.explode(keys).alias("k"), "allowed", "blocked")
    counts = (
        counted.select(F.explode(F.array("k.key", "k.context")).alias("key"), "allowed", "blocked")
        .groupBy("key")
        .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    )
    wanted = asked.select("gram").distinct().select("gram", F.explode(keys).alias("k"))
    wanted = wanted.select("gram", "k.n", F.explode(F.array(F.struct(F.lit(False).alias("c"), F.col("k.key").alias("key")),
                                                            F.struct(F.lit(True).alias("c"), F.col("k.context").alias("key")))).alias("s"))
    found = wanted.select("gram", "n", "s.c", "s.key").join(counts.hint("merge"), "key", "left")
    levels = found.groupBy("gram", "n").agg(
        *(
            F.sum(F.when(F.col("c") == whole, F.col(kind)).otherwise(0)).cast("double").alias(f"{kind}_{name}")
            for kind in ("allowed", "blocked")
            for whole, name in ((False, "seen"), (True, "of"))
        )
    )
    levels = levels.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("n", *levels.columns[2:]))).alias("levels"))

    def chance(kind: str) -> Column:
        return F.aggregate(
            "levels", F.lit(1.0 / ALPHABET), lambda p, x: (x[f"{kind}_seen"] + p) / (x[f"{kind}_of"] + 1.0)
        )

    return levels.select("gram", (F.log(chance("allowed")) - F.log(chance("blocked"))).alias("score"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``urls`` (distinct ``host, path``) with the mean score per character of each as ``score``.

    ``allowed`` and ``blocked`` say how many such URLs the rules allow or block. ``held_out`` ones train no model.
    """
    # A number stands for the URL beside each of its characters; written once, it stays the same.
    # Spark expects as many grams as URLs and would copy them all to every task, by way of the driver: each join is a merge.
    urls = saved(urls.withColumn("number", F.monotonically_increasing_id()), "urls")
    cut = urls.select("number", "held_out", "allowed", "blocked", F.explode(grams(F.concat("host", "path"))).alias("gram"))
    trains = lambda kind: F.sum(F.when(F.col("held_out"), 0).otherwise(F.col(kind))).alias(kind)
    counted = cut.groupBy("gram").agg(trains("allowed"), trains("blocked"))
    scored = cut.select("number", "gram").join(gram_scores(counted, counted).hint("merge"), "gram")
    return urls.join(scored.groupBy("number").agg(F.avg("score").alias("score")).hint("merge"), "number").drop("number")


def dividing_score(scores: DataFrame) -> float:
    """Halfway between the mean scores of held-out allowed and blocked URLs; 0 when there are none of one kind."""
    means = [F.sum(F.col("score") * F.col(kind)) / F.nullif(F.sum(kind), F.lit(0)) for kind in ("allowed", "blocked")]
    allowed, blocked = scores.where("held_out").agg(*means).first()
    return 0.0 if allowed is None or blocked is None else (allowed + blocked) / 2


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``: adds ``host, path, rule, score, verdict``.

    ``rule`` names the longest fitting rule, whose verdict counts; without one ``rule`` is null and
    the character models decide. A null or malformed URL has an empty host and path and is judged
    like any other, repeated rows are kept, input columns with the added names are replaced, and
    an empty table gives no rows.
    """
    host, path = split_url(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", decide(F.col("host"), F.col("path"), rules))
    of = lambda verdict: F.count_if(F.col("rule.verdict") == verdict)
    urls = judged.groupBy("host", "path").agg(of("allow").alias("allowed"), of("block").alias("blocked"))
    urls = urls.withColumn("held_out", F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0)
    scores = saved(score_urls(urls), "url-scores")
    likely = F.when(F.col("score") >= dividing_score(scores), "allow").otherwise("block")
    return (
        judged.drop("score", "verdict")
        .join(scores.select("host", "path", "score").hint("merge"), ["host", "path"])
        .withColumns({"rule": F.col("rule.name"), "verdict": F.coalesce("rule.verdict", likely)})
    )

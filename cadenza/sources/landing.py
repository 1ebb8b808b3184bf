"""Loading landed JSON files into the staging tables.

Files land in storage one line per row of ``landing_files``: log files hold one JSON object per
line, song files one JSON object each. A file may land several times; only its latest landing
is its content. Lines are parsed by Spark's JSON reader with explicit schemas (never
inferred), and every staging column is bound and typed:

* log lines bind column *i* to the *i*-th path of the path list, at any depth; song lines bind by key name;
* text columns take JSON strings as they are, and JSON numbers as their literal text (the JSON
  reader would rewrite 57.10000 or 1541105830796.0, so the literal is taken from the line);
* integer columns take integers, numbers with a zero fraction and quoted digit strings;
* second columns take any number or quoted number, truncated toward zero.

A line that is not one JSON object, holds a value its column cannot take, lacks a log time or
holds a text value over the declared width is rejected with the first reason that applies.
Parsing, binding and validation are column expressions in one projection: no Python runs per
line, and the work is split by the file scan like any other Parquet read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.numbers import truncate_seconds
from cadenza.functions.text import utf8_bytes
from cadenza.operators.skew import skew_safe_join
from cadenza.schemas import MAX_TEXT_BYTES, SECONDS, STAGING_EVENTS, STAGING_SONGS, TableSpec

LOG_PREFIX = "log_data/"
SONG_PREFIX = "song_data/"
LINE_COLUMNS = ("line_id", "path", "line_no")
# Files whose latest arrivals (about 100 bytes each) may be copied to every task.
BROADCAST_MAX_FILES = 500_000

# Rejection reasons, in the order they are tested.
MALFORMED, BAD_VALUE, NULL_TS, TOO_LONG = "malformed", "bad_value", "null_ts", "too_long"

# Reader options that keep the text of a line that can't be read as asked.
MARK_CORRUPT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

# One step of a JSON path: ['name'], .name or [position].
_STEP = re.compile(r"""\[\s*'([^']*)'\s*\]|\.([A-Za-z_][A-Za-z0-9_]*)|\[\s*([0-9]+)\s*\]""")


def under(prefix: str) -> Column:
    """Paths below ``prefix`` at any depth."""
    return F.col("path").startswith(prefix)


def latest_landing(landing: DataFrame, prefix: str) -> DataFrame:
    """Lines of the latest landing of each path under ``prefix``.

    The latest arrival per path is a small aggregate (one row per file) that is copied to the lines, so these
    don't move and no task ever holds a whole path's history. Beyond ``BROADCAST_MAX_FILES``, the lines of large
    files are spread.
    """
    lines = landing.where(under(prefix))
    latest = lines.groupBy(F.col("path").alias("_path")).agg(F.max("arrived_at").alias("_latest"))
    same = (F.col("path") == F.col("_path")) & (F.col("arrived_at") == F.col("_latest"))
    mine, theirs = [F.col("path"), F.col("arrived_at")], [F.col("_path"), F.col("_latest")]
    return skew_safe_join(lines, latest, mine, theirs, same, "left_semi", BROADCAST_MAX_FILES)


def in_window(landing: DataFrame, since=None, until=None) -> DataFrame:
    """Landed rows with since < arrived_at <= until (either bound may be open)."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("arrived_at") > F.lit(since))
    if until is not None:
        cond = cond & (F.col("arrived_at") <= F.lit(until))
    return landing.where(cond)


def is_blank(blank_only: bool = True) -> Column:
    """Empty bodies (and, when ``blank_only``, bodies of white space only)."""
    body = F.coalesce("body", F.lit(""))
    return body.rlike(r"^\s*$") if blank_only else body == ""


def skip_blank(lines: DataFrame, blank_only: bool = True) -> DataFrame:
    """Lines that are not blank."""
    return lines.where(~is_blank(blank_only))


@dataclass(frozen=True)
class Binding:
    """Where a staging column's value is found in a line."""

    column: str
    path: str

    @property
    def steps(self) -> tuple[str | int, ...]:
        """The keys and list positions that lead to the value."""
        found, at = [], 1
        while self.path.startswith("$") and at < len(self.path) and (m := _STEP.match(self.path, at)):
            found.append(int(m[3]) if m[3] is not None else m[1] if m[1] is not None else m[2])
            at = m.end()
        if at != len(self.path) or not found or not isinstance(found[-1], str):
            raise ValueError(f"a path gives keys and list positions and ends with a key, such as $['a'][0]['b'], got {self.path}")
        return tuple(found)


def bindings_by_name(spec: TableSpec) -> list[Binding]:
    return [Binding(c, f"$['{c}']") for c in spec.columns]


def bindings_from_paths(spec: TableSpec, paths: list[tuple[int, str]]) -> list[Binding]:
    """Column i of ``spec`` takes the path at position i (1-based)."""
    by_pos = dict(paths)
    if sorted(by_pos) != list(range(1, len(spec.columns) + 1)):
        raise ValueError(
            f"the path list must give positions 1..{len(spec.columns)} once each, got {sorted(by_pos)}"
        )
    return [Binding(c, by_pos[i + 1]) for i, c in enumerate(spec.columns)]


def read_path_list(json_paths: DataFrame, width: int) -> list[tuple[int, str]]:
    """The (position, path) list. It is configuration with one row per staging column, so it
    is fetched with a bound: a longer list is an error, never a large collect."""
    rows = json_paths.select("position", "json_path").limit(width + 1).collect()
    if len(rows) > width:
        raise ValueError(f"the path list has more than {width} entries")
    return [(int(r.position), str(r.json_path)) for r in rows]


def _token_pattern(key: str, value: str) -> str:
    # The key as a JSON member name (not inside an escaped string), then the start of its value. A pattern that
    # starts with plain text is found much faster than one that looks back at every character.
    name = '"' + re.escape(key) + '"'
    return name + r"(?<!\\" + name + r")\s*:\s*" + value


# Text values that may come from a JSON number, boolean, object or array rather than a string.
_SUSPECT_TEXT = r"^(-?[0-9]|true$|false$|\{|\[)"

# A line with one pair of braces, which span all of it.
_ONE_PAIR = r"^\s*\{[^{}]*+\}\s*$"


# An object or array inside another one, without further ones in it; strings may hold any bracket.
_INNERMOST = r'([:,\[]\s*)[\{\[](?:[^\[\]{}"]|"(?:[^"\\]|\\.)*+")*+[\}\]]'


def _top_level(body: Column) -> Column:
    """The line with every nested object and array cut down to its opening bracket.

    One pass takes the innermost ones, so as many passes as there are brackets take all.
    """
    brackets = F.length(F.regexp_replace(body, r"[^\[{]", ""))
    shallow = F.aggregate(F.sequence(F.lit(1), brackets), body, lambda text, _: F.regexp_replace(text, _INNERMOST, "$1\u0001"))
    # Most lines hold one opening bracket, which is faster to see than the absence of nested ones.
    return F.when((body.contains("[") | (F.locate("{", body, 2) > 0)) & body.rlike(r"[:,\[]\s*[\{\[]"), F.regexp_replace(shallow, "\u0001", "{")).otherwise(body)


def _token(key: str, text: Column, within: Column) -> Column:
    """The raw start of the key's value in an object, for text that may not come from a JSON
    string: the whole literal of a number, else its first character; null for other text."""
    tok = F.regexp_extract(_top_level(within), _token_pattern(key, r"(-?[0-9][0-9.eE+\-]*|.)"), 1)
    return F.when(text.rlike(_SUSPECT_TEXT), tok)


def _inner(outer: Column, step: str | int) -> Column:
    """The JSON text of the object or list that one step leads to; null when there is none."""
    if isinstance(step, int):
        return F.get(F.from_json(outer, "array<string>"), F.lit(step))
    def read(kind: T.DataType) -> Column:
        return F.from_json(outer, T.StructType([T.StructField(step, kind)])).getField(step)

    # Text that looks like an object or list may be a string; only a real one can be read as such.
    text, member = read(T.StringType()), T.StructType([T.StructField("_", T.StringType())])
    return F.when(text.startswith("{") & read(member).isNotNull(), text).when(
        text.startswith("[") & read(T.ArrayType(T.StringType())).isNotNull(), text
    )


def _text_value(text: Column, tok: Column) -> tuple[Column, Column]:
    """(value, bad) of a text column from its parsed text and raw token.

    JSON strings keep their text; a number keeps its literal digits and a boolean its word;
    an object or array cannot be text.
    """
    nested = F.coalesce(tok.isin("{", "["), F.lit(False))
    number = F.coalesce(tok.rlike("^-?[0-9]"), F.lit(False))
    value = F.when(nested, F.lit(None)).when(number, tok).otherwise(text)
    return value, nested


def _number_value(dtype: T.DataType, text: Column, number: Column) -> tuple[Column, Column]:
    """(value, bad) of a numeric column: ``number`` is the exact decimal parse, ``text`` the text of a
    value that may be no number."""
    if dtype == SECONDS:
        value = F.when(number.isNotNull(), truncate_seconds(number))
    else:
        value = F.when(number == F.floor(number), number.try_cast(dtype))
    return value, (number.isNotNull() | text.isNotNull()) & value.isNull()


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Lines dealt out evenly over tasks.

    Parsing a line takes far longer than moving it, and one compressed file can hold millions of lines.
    """
    spark = lines.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return lines.repartition(tasks, *lines.columns)


def is_one_object(body: Column, parsed: Column) -> Column:
    """One JSON object and nothing after it; ``parsed`` is the line read as an object, with its ``_corrupt`` text."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    whole = body.rlike(_ONE_PAIR) | (body.rlike(r"^\s*\{") & body.rlike(r"\}\s*$") & alone)
    return parsed.isNotNull() & parsed["_corrupt"].isNull() & whole


def parse_lines(
    lines: DataFrame,
    spec: TableSpec,
    bindings: list[Binding],
    require: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
    max_bytes: int | None = MAX_TEXT_BYTES,
) -> DataFrame:
    """Typed staging columns plus ``reason`` (null when the line is accepted) for every line.

    A path may lead through objects and lists; one that leads nowhere gives null. Each object that holds bound
    values is parsed twice by Spark's JSON reader: once for the text columns, which
    also marks lines that are not one JSON object, and once with the numeric keys as
    decimal(38,18), which reads number literals (and quoted numbers) exactly. Only objects where a numeric key
    holds something else are parsed again, with these keys as text. ``require`` names
    columns that must hold a value (the log time); a line without one is rejected as
    ``null_ts``. ``keep`` names further line columns to carry along. Text over ``max_bytes`` is rejected, unless
    that is None.
    """
    types = {f.name: f.dataType for f in spec.schema.fields}
    line_cols = (*LINE_COLUMNS, *keep)
    # The objects that hold the values, by the steps that lead there; the line itself comes first.
    holders = [(), *sorted({b.steps[:n] for b in bindings for n in range(1, len(b.steps))}, key=lambda x: (len(x), str(x)))]
    held_in = {steps: "body" if not steps else f"_in{i}" for i, steps in enumerate(holders)}
    v = lines.select(*line_cols, "body")
    for steps in holders[1:]:
        v = v.withColumn(held_in[steps], _inner(F.col(held_in[steps[:-1]]), steps[-1]))
    parsed, again, tokens, opts = [], [], {}, MARK_CORRUPT
    for i, steps in enumerate(holders):
        here = [b for b in bindings if b.steps[:-1] == steps]
        keys = list(dict.fromkeys(b.steps[-1] for b in here if isinstance(types[b.column], T.StringType)))
        numeric_keys = list(dict.fromkeys(b.steps[-1] for b in here if not isinstance(types[b.column], T.StringType)))
        corrupt = T.StructField("_corrupt", T.StringType())
        parsed.append(F.from_json(held_in[steps], T.StructType([T.StructField(k, T.StringType()) for k in keys] + [corrupt]), opts).alias(f"_t{i}"))
        as_number = T.StructType([T.StructField(k, T.DecimalType(38, 18)) for k in numeric_keys] + [corrupt])
        parsed.append(F.from_json(held_in[steps], as_number, opts).alias(f"_n{i}"))
        as_written = F.from_json(held_in[steps], T.StructType([T.StructField(k, T.StringType()) for k in numeric_keys] + [corrupt]), opts)
        again.append(F.when(F.col(f"_n{i}._corrupt").isNotNull(), as_written).alias(f"_x{i}"))
        for k in keys:
            tokens[(*steps, k)] = _token(k, F.col(f"_t{i}").getField(k), F.col(held_in[steps])).alias(f"_tok{len(tokens)}")
    v = v.select("*", *parsed)
    obj = is_one_object(F.col("body"), F.col("_t0")) & F.col("_x0._corrupt").isNull()
    v = v.select("*", *again, *tokens.values())
    token_of = {steps: f"_tok{i}" for i, steps in enumerate(tokens)}
    typed, bads, longs = [], [], []
    for b in bindings:
        i = holders.index(b.steps[:-1])
        if isinstance(types[b.column], T.StringType):
            value, bad = _text_value(F.col(f"_t{i}").getField(b.steps[-1]), F.col(token_of[b.steps]))
            if max_bytes is not None:
                longs.append(utf8_bytes(F.col(b.column)) > max_bytes)
        else:
            value, bad = _number_value(types[b.column], *[F.col(f"_{parse}{i}").getField(b.steps[-1]) for parse in "xn"])
        typed.append(value.alias(b.column))
        bads.append(bad)
    any_bad_expr = F.lit(False)
    for x in bads:
        any_bad_expr = any_bad_expr | F.coalesce(x, F.lit(False))
    staged = v.select(*line_cols, F.coalesce(obj, F.lit(False)).alias("_obj"), *typed, any_bad_expr.alias("_bad"))
    missing = F.lit(False)
    for c in require:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for x in longs:
        too_long = too_long | F.coalesce(x, F.lit(False))
    reason = (
        F.when(~F.col("_obj"), F.lit(MALFORMED))
        .when(F.col("_bad"), F.lit(BAD_VALUE))
        .when(missing, F.lit(NULL_TS))
        .when(too_long, F.lit(TOO_LONG))
    )
    cols = [F.when(F.col("_obj"), F.col(c)).alias(c) for c in spec.columns]
    # The row is emitted through a one-element generator. Filters on its output (accepted or
    # rejected lines) then stay above the parse: without it, Catalyst would push them down by
    # inlining the whole validation into the scan filter, evaluating it once per reference.
    row = F.struct(*cols, reason.alias("reason"))
    return staged.select(*line_cols, F.inline(F.array(row)))


def parse_log_lines(
    lines: DataFrame, paths: list[tuple[int, str]], keep: tuple[str, ...] = (), max_bytes: int | None = MAX_TEXT_BYTES
) -> DataFrame:
    return parse_lines(lines, STAGING_EVENTS, bindings_from_paths(STAGING_EVENTS, paths), ("ts",), keep, max_bytes)


def parse_song_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return parse_lines(lines, STAGING_SONGS, bindings_by_name(STAGING_SONGS), keep=keep)


def accepted(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*spec.columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def log_lines(landing: DataFrame) -> DataFrame:
    """Log lines to load: latest landing of each log file, blank lines skipped."""
    return spread_for_parsing(skip_blank(latest_landing(landing, LOG_PREFIX), blank_only=True))


def song_lines(landing: DataFrame) -> DataFrame:
    """Song documents to load: latest landing of each song file, empty bodies skipped."""
    return spread_for_parsing(skip_blank(latest_landing(landing, SONG_PREFIX), blank_only=False))

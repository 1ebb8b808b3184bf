"""Table specifications of the listening warehouse.

Two staging tables hold the typed raw input (log events and catalog records); five star tables
(one fact, four dimensions) are built from them. Each spec carries its Spark schema, its declared
key, the columns declared NOT NULL and the physical layout it is published with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared width of every text column, counted in UTF-8 bytes.
MAX_TEXT_BYTES = 200

# Whole-second durations: a NUMERIC column without scale.
SECONDS = T.DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = None
    not_null: tuple[str, ...] = ()
    cluster_by: str | None = None
    sort_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", SECONDS), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", L), ("sessionId", I), ("song", S), ("status", I),
        ("ts", L), ("userAgent", S), ("userId", S),
    ),
    not_null=("ts",),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", S), ("artist_longitude", S),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", SECONDS), ("year", I),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", S), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ),
    key="songplay_id",
    not_null=("start_time", "user_id"),
    cluster_by="user_id",
    sort_by="start_time",
)

USERS = TableSpec(
    "users",
    _struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    key="user_id",
    sort_by="user_id",
)

SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", SECONDS)),
    key="song_id",
    cluster_by="artist_id",
    sort_by="song_id",
)

ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", S), ("longitude", S)),
    key="artist_id",
    sort_by="artist_id",
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
        ("weekday", I),
    ),
    key="start_time",
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    sort_by="start_time",
)

QUARANTINE = TableSpec(
    "quarantine",
    _struct(("line_id", L), ("path", S), ("line_no", I), ("reason", S)),
)

STAGING = (STAGING_EVENTS, STAGING_SONGS)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE = STAGING + STAR
ALL_TABLES = {t.name: t for t in WAREHOUSE + (QUARANTINE,)}

# Raw inputs as they are stored: the log and the catalog with JSON value types, and the
# landed files. Readers always pass these schemas; nothing is inferred.
LISTEN_LOG = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", T.DoubleType()), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", T.DoubleType()), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
)

SONG_CATALOG = _struct(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", S), ("artist_longitude", S),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", T.DoubleType()), ("year", I),
)

LANDING_FILES = _struct(
    ("line_id", L), ("path", S), ("line_no", I), ("body", S), ("arrived_at", T.TimestampType()),
)

JSON_PATHS = _struct(("position", I), ("column_name", S), ("json_path", S))

RAW = {
    "listen_log": LISTEN_LOG,
    "song_catalog": SONG_CATALOG,
    "landing_files": LANDING_FILES,
    "json_paths": JSON_PATHS,
}

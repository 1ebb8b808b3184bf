"""Warehouse tables: create, reset, write, read and publish.

Each warehouse lives in one folder (under the session's ``spark.checkpoint.dir`` unless given)
and one catalog database. Tables are external Parquet tables inside the folder, so a new session
registers them over the same files and a restarted job sees what an earlier run wrote:

    <root>/<table>/v000002/<load>/part-....parquet

An overwrite writes a new version folder, and the table moves to it once the write has finished; until
then, and after a failed write, it keeps its old rows. An append writes the folder of its load inside
the current version. A load that is run again replaces its own folder, so it adds nothing twice.
Older versions stay until ``remove_replaced`` deletes those of the running process, or someone deletes them.

A ``Change`` replaces several tables at one moment. Its version folders carry its id (``v000003-<id>``) and count
only once the file ``_changes/<id>`` exists, so a job that stops before has changed nothing.

Files may hold columns that the declared table leaves out, such as the file a row was loaded from. Table
readers don't see them; ``read_files`` does.

Writes check the table's declared constraints on the way, because Spark enforces neither
NOT NULL nor text widths on Parquet.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import utf8_bytes
from cadenza.plans.quality import table_counts
from cadenza.schemas import ALL_TABLES, MAX_TEXT_BYTES, STAGING, WAREHOUSE, TableSpec
from cadenza.session import file_system, names_in, new_folder


def checked_column(spec: TableSpec, field: T.StructField, widths: bool) -> Column:
    """The column, or a runtime error naming the table and column when its value would break a
    declared NOT NULL or (with ``widths``) the declared text width."""
    c = F.col(field.name).cast(field.dataType)
    bad = F.lit(False)
    problems = []
    if field.name in spec.not_null:
        bad = bad | c.isNull()
        problems.append("null")
    if widths and isinstance(field.dataType, T.StringType):
        bad = bad | F.coalesce(utf8_bytes(c) > MAX_TEXT_BYTES, F.lit(False))
        problems.append(f"over {MAX_TEXT_BYTES} bytes")
    if not problems:
        return c.alias(field.name)
    msg = f"{spec.name}.{field.name}: a {' or '.join(problems)} value blocks the write"
    return F.when(bad, F.raise_error(F.lit(msg)).cast(field.dataType)).otherwise(c).alias(field.name)


# Version folders that this process has written.
_made_here: set[str] = set()


def number(version: str) -> int:
    """The number of a version folder such as v000002 or v000003-1f2e3d."""
    return int(version[1:].split("-")[0])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "wh_" + hashlib.sha1(self.root.encode()).hexdigest()[:16]

    # -- names -------------------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def versions(self, table: str) -> list[str]:
        """Version folders of the table, latest first, finished or not."""
        names = [v for v in names_in(self.spark, f"{self.root}/{table}") if v.startswith("v")]
        return sorted(names, key=number, reverse=True)

    def location(self, table: str) -> str:
        """Folder of the table's latest version that has a finished write and belongs to no unfinished change."""
        changes = set(names_in(self.spark, f"{self.root}/_changes"))
        for version in self.versions(table):
            folder, _, change = f"{self.root}/{table}/{version}", *version.partition("-")[1:]
            if change and change not in changes:
                continue
            if any("_SUCCESS" in names_in(self.spark, f"{folder}/{load}") for load in names_in(self.spark, folder)):
                return folder
        return f"{self.root}/{table}/v000000"

    # -- definition --------------------------------------------------------------------
    def create(self, specs: tuple[TableSpec, ...] = tuple(ALL_TABLES.values())) -> "Warehouse":
        """Create the database and every table unless it exists (register existing files)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
        for spec in specs:
            folder = self.location(spec.name)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({spec.ddl()}) "
                f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'"
            )
            self._move(spec.name, folder)
        return self

    def _move(self, table: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name(table))

    def drop(self, specs: tuple[TableSpec, ...] = tuple(ALL_TABLES.values())) -> None:
        for spec in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def reset(self, specs: tuple[TableSpec, ...] = tuple(ALL_TABLES.values())) -> DataFrame:
        """Drop and recreate the tables, emptied; returns their (all zero) counts."""
        self.drop(specs)
        self.create(specs)
        for spec in specs:
            self.write(spec.name, self.spark.createDataFrame([], spec.schema), check=False)
        return self.counts([s.name for s in specs])

    # -- data --------------------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_files(self, table: str, extra: str, folder: str | None = None) -> DataFrame:
        """The table with the columns ``extra`` (a DDL list) of its files, null where a file lacks one."""
        schema = T.StructType(ALL_TABLES[table].schema.fields + T.StructType.fromDDL(extra).fields)
        folder = folder or self.location(table)
        if not names_in(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)

    def write(
        self, table: str, df: DataFrame, mode: str = "overwrite", check: bool = True, load: str | None = None, extra: tuple[str, ...] = ()
    ) -> None:
        """Append or overwrite ``table`` with ``df``, in table column order, then the columns ``extra``.

        ``load`` names the load that writes: appending again under the same name replaces what that
        load appended before. Without it every append adds its rows.

        With ``check``, the write fails at the first value that breaks a declared NOT NULL or,
        for staging tables, the declared text width: the check runs inside the writing tasks, in
        the same single pass over the rows. A failed overwrite leaves the table as it was.
        """
        folder = self.next_version(table) if mode == "overwrite" else self.location(table)
        self.save(table, df, folder, check, load, extra)
        self._move(table, folder)

    def next_version(self, table: str, change: str = "") -> str:
        latest = next(iter(self.versions(table)), "v000000")
        return f"{self.root}/{table}/v{number(latest) + 1:06d}" + (f"-{change}" if change else "")

    def save(self, table: str, df: DataFrame, folder: str, check: bool, load: str | None, extra: tuple[str, ...]) -> None:
        """Write the rows of one load into a version folder of the table."""
        spec = ALL_TABLES[table]
        widths = check and spec in STAGING
        if check:
            cols = [checked_column(spec, f, widths) for f in spec.schema.fields]
        else:
            cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        part = hashlib.sha1((load or uuid.uuid4().hex).encode()).hexdigest()
        if not names_in(self.spark, folder):
            _made_here.add(folder)
        # The marker of a finished write is what location() looks for.
        marked = df.select(*cols, *extra).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        marked.mode("overwrite").parquet(f"{folder}/{part}")

    def remove_replaced(self, tables: list[str]) -> list[str]:
        """Delete older versions of the tables that this process wrote; returns those of others, which stay."""
        left = []
        for table in tables:
            current = self.location(table)
            for version in self.versions(table):
                folder = f"{self.root}/{table}/{version}"
                if folder in _made_here and folder != current:
                    fs, where = file_system(self.spark, folder)
                    fs.delete(where, True)
                    _made_here.discard(folder)
                elif folder != current:
                    left.append(folder)
        return left

    def counts(self, tables: list[str] | None = None) -> DataFrame:
        names = tables or [s.name for s in WAREHOUSE]
        return table_counts({n: self.read(n) for n in names})


class Change:
    """New contents for several tables of a warehouse, which all take effect with ``commit``.

    Until then the tables keep their rows, also if the process ends. Ending after the commit is recorded but
    before this session's tables have moved loses nothing either: ``Warehouse.create`` moves them.
    """

    def __init__(self, wh: Warehouse):
        self.wh, self.id = wh, uuid.uuid4().hex[:12]
        self.folders: dict[str, str] = {}

    def write(self, table: str, df: DataFrame, check: bool = True, extra: tuple[str, ...] = ()) -> None:
        folder = self.wh.next_version(table, self.id)
        self.wh.save(table, df, folder, check, None, extra)
        self.folders[table] = folder

    def read(self, table: str, extra: str = "") -> DataFrame:
        """The table as it will be."""
        return self.wh.read_files(table, extra, self.folders.get(table))

    def commit(self) -> None:
        fs, where = file_system(self.wh.spark, f"{self.wh.root}/_changes/{self.id}")
        if not fs.createNewFile(where):
            raise RuntimeError(f"change {self.id} is already recorded")
        for table, folder in self.folders.items():
            self.wh._move(table, folder)


def written(spark: SparkSession, table: str, df: DataFrame, check: bool = True) -> DataFrame:
    """``df`` written as ``table`` of a new warehouse, and read back from there."""
    wh = Warehouse(spark, new_folder(spark, "warehouse")).create((ALL_TABLES[table],))
    wh.write(table, df, check=check)
    return wh.read(table)

"""Steps that several operators share: Arrow passes over whole tables and saved intermediate tables."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cadenza.session import file_system, new_folder
from cadenza.shipping import ship

ship(__name__)

# Bytes of text that one call of a vectorised function gets at most (one longer text comes alone).
SLICE_BYTES = 1 << 20
# Rows that Spark hands to Python at once; long texts in larger batches would fill an executor's memory.
BATCH_ROWS = 1000


# Folders of the tables that this process has saved.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the table read back.

    It cuts the lineage with committed files that outlive lost executors.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned. Everything made from them must have been saved before."""
    for table in tables:
        fs, where = file_system(table.sparkSession, _folders.pop(table))
        fs.delete(where, True)


def short_batches(df: DataFrame) -> DataFrame:
    """``df``, in whose session Arrow batches have at most ``BATCH_ROWS`` rows from now on."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= BATCH_ROWS:
        df.sparkSession.conf.set(name, str(BATCH_ROWS))
    return df


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each part."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for i, n in enumerate(sizes):
            if held and held + n > most:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += int(n)
        if first < batch.num_rows:
            yield batch.slice(first)


def append(df: DataFrame, text: str, added: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL list) that ``compute`` returns for each slice of rows.

    Columns of ``df`` that share a name with an added one are replaced. All others pass through.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batches):
        for part in slices(batches, text):
            columns = [part.column(f.name) for f in kept] + compute(part)
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + new.names)

    return short_batches(df).mapInArrow(run, StructType(kept + list(new)))


def texts_of(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, with null as the empty text."""
    return [x or "" for x in column.to_pylist()]

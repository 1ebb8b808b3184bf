"""Stream sinks that land each micro-batch exactly once, and the stream runner.

A ``BatchTable`` writes micro-batch N into its own folder ``batch_id=N``. A batch replayed
after a restart (Spark replays the last uncommitted batch from the checkpoint) overwrites its
own folder, so every batch lands exactly once however often the job stops. Reading the table
discovers ``batch_id`` as a partition column; ``read_before(N)`` gives what earlier batches
wrote, which is how a batch skips rows that earlier batches already emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{BATCH}={batch_id}")

    def _read(self, path: str) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH, T.LongType())])
        try:
            return self.spark.read.schema(full).option("basePath", self.root).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], full)
            raise

    def read(self) -> DataFrame:
        return self._read(self.root)

    def read_batch(self, batch_id: int) -> DataFrame:
        """What one batch wrote, without listing the others."""
        return self._read(f"{self.root}/{BATCH}={batch_id}")

    def read_before(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col(BATCH) < F.lit(batch_id)).drop(BATCH)

    def rows(self) -> DataFrame:
        return self.read().drop(BATCH)


def drain(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    output_mode: str = "append",
) -> None:
    """Run ``handler`` on every micro-batch of what is available now, then stop.

    Progress is saved in ``checkpoint``; starting again with the same folder resumes after the
    last committed batch and reads only new input.
    """
    q = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"stream {name} failed: {err}")

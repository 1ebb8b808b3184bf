"""Lines of JSON files as they lie in storage, in nested folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.schemas import LANDING_FILES
from cadenza.session import file_system


def _bytes(spark: SparkSession, setting: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting))


def json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``, at any depth, with the columns of ``landing_files``.

    ``path`` is relative to ``folder`` and ``arrived_at`` the time the file was last changed. Large files are read
    in blocks by many tasks. A line's number is its place in the block plus the lines of the blocks before,
    which a second, column-free pass over the files with several blocks counts.
    """
    _, root = file_system(spark, folder)
    skipped = len(root.toUri().getPath().rstrip("/")) + 2
    # Spark gives a file as a URI, in which a plus sign is no space. Its path follows the scheme and the host.
    full = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    path = F.substring(F.regexp_replace(full, "^[^:/]+:(//[^/]*)?", ""), skipped, 1 << 30)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.monotonically_increasing_id().alias("line_id"),
            path.alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_size").alias("bytes"),
            F.col("_metadata.file_block_length").alias("block_bytes"),
            F.col("value").alias("body"),
        )
    )
    # Spark never cuts files up to this size, so it need not open them for the second pass.
    whole = min(_bytes(spark, "spark.sql.files.maxPartitionBytes"), _bytes(spark, "spark.sql.files.openCostInBytes"))
    cut = lines.where((F.col("bytes") > whole) & (F.col("block_bytes") < F.col("bytes")))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("path", "block").agg(F.count("*").alias("n")).select("path", "block", F.sum("n").over(before).alias("before"))
    place = F.row_number().over(Window.partitionBy("path", "block").orderBy("line_id"))
    numbered = lines.withColumn("place", place).join(blocks, ["path", "block"], "left")
    numbered = numbered.withColumn("line_no", F.col("place") + F.coalesce("before", F.lit(0)))
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_FILES.fields])

"""Read raw tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from chaintally import files
from chaintally.sources.raw import READ_OPTIONS, SCHEMAS, RawFolder


def open_feed(raw: RawFolder, table: str, work_dir: str, batches: int) -> DataFrame:
    """Stream a raw table, reading existing data in about `batches` micro-batches. With 1, batch size is unlimited.

    A directory is read in place, including files added later. The file source cannot split a file across
    batches, so a single-file table is first range-partitioned by `fetched_at` into files under `work_dir`.
    """
    if batches < 1:
        raise ValueError(f"a feed has at least one batch, not {batches}")
    spark = raw.spark
    path = raw.path(table)
    file_format = raw.file_format
    if signature := files.get_file_signature(spark, path):
        _split_into_batches_once(raw[table], f"{work_dir}/{table}/{signature}", batches)
        path = f"{work_dir}/{table}/*"
        file_format = "parquet"
    reader = spark.readStream
    if batches > 1:
        n_files = len(spark.read.load(path, file_format, SCHEMAS[table]).inputFiles())
        reader = reader.option(
            "maxFilesPerTrigger", max(1, math.ceil(n_files / batches))
        )
    return reader.load(path, file_format, SCHEMAS[table], **READ_OPTIONS[file_format])


def _split_into_batches_once(df: DataFrame, output_dir: str, batches: int) -> None:
    """Split `df` into files unless already done. Retrying an interrupted split is safe: the jobs deduplicate rows."""
    spark = df.sparkSession
    if not files.exists(spark, f"{output_dir}/_SUCCESS"):
        n_partitions = max(batches, df.rdd.getNumPartitions())
        df.repartitionByRange(n_partitions, "fetched_at").write.mode("append").parquet(
            output_dir
        )
        files.set_mtimes_in_name_order(spark, output_dir)

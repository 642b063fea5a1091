"""Export results to plain `<format>/<name>` directories that any tool can read."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintally import files
from chaintally.runtime import run_together

# Options that make each format round-trip losslessly, including nulls and empty strings.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true", "nullValue": r"\N"},
}


def export(
    spark: SparkSession, results: dict[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Write each result in every format and read it back, returning DataFrames keyed by `<format>/<name>`.

    All outputs are staged before any is moved into place, so a failed write leaves the previous export
    intact. Replaced directories are archived under `_earlier`.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    outputs = {
        f"{fmt}/{name}": (fmt, df)
        for fmt in FORMAT_OPTIONS
        for name, df in results.items()
    }

    def write_staged(subdir: str, fmt: str, df: DataFrame) -> None:
        df.write.save(
            f"{root}/_unfinished/{subdir}-{run_id}", fmt, **FORMAT_OPTIONS[fmt]
        )

    run_together(
        spark,
        [partial(write_staged, subdir, *output) for subdir, output in outputs.items()],
    )
    for subdir in outputs:
        if files.exists(spark, f"{root}/{subdir}"):
            files.move(spark, f"{root}/{subdir}", f"{root}/_earlier/{run_id}/{subdir}")
        files.move(spark, f"{root}/_unfinished/{subdir}-{run_id}", f"{root}/{subdir}")
    return {
        subdir: spark.read.load(
            f"{root}/{subdir}", fmt, df.schema, mode="FAILFAST", **FORMAT_OPTIONS[fmt]
        )
        for subdir, (fmt, df) in outputs.items()
    }

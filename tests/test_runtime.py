"""An iteration checkpoint is deleted only after the next one has been written."""

import pytest
from pyspark.errors import PySparkException

from chaintally import files
from chaintally.runtime import IterationCheckpointer


def test_advance_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first = checkpointer.advance(spark.range(3))
    first_files = first.inputFiles()
    second = checkpointer.advance(first.selectExpr("id + 1 as id"))
    assert sorted(row.id for row in second.collect()) == [1, 2, 3]
    assert first_files and not any(files.exists(spark, path) for path in first_files)


def test_failed_advance_preserves_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first = checkpointer.advance(spark.range(3))
    with pytest.raises(PySparkException):
        checkpointer.advance(first.selectExpr("id + raise_error('stopped') as id"))
    assert checkpointer.advance(first).count() == 3

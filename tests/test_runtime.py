"""Tests that cleanup deletes only intermediate tables, and only once they are no longer needed."""

from pathlib import Path

import pytest

from sondera import filesystem
from sondera.operators.pagerank import pagerank
from sondera.runtime import (
    run_concurrently,
    materialize_table,
    release,
    get_checkpoint_dir,
    temporary_tables,
)


def stored_tables(spark):
    return set(
        Path(filesystem.resolve_filesystem(get_checkpoint_dir(spark))[1]).glob(
            "table_*"
        )
    )


def test_temporary_tables_are_deleted_on_exit_unless_retained(spark):
    before = stored_tables(spark)
    with temporary_tables():
        with temporary_tables() as retain:
            run_concurrently(spark, lambda: materialize_table(spark.range(2)))
            retained_df = retain(materialize_table(spark.range(3)))
            assert len(stored_tables(spark) - before) == 2
        assert len(stored_tables(spark) - before) == 1 and retained_df.count() == 3
    assert stored_tables(spark) == before


def test_temporary_tables_are_deleted_on_exception(spark):
    before = stored_tables(spark)
    with pytest.raises(ZeroDivisionError), temporary_tables():
        materialize_table(spark.range(2)).count() / 0
    assert stored_tables(spark) == before


def test_release_does_not_delete_caller_owned_table(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "own"))
    caller_df = spark.read.parquet(str(tmp_path / "own"))
    release(caller_df)
    assert caller_df.count() == 4


def test_pagerank_cleans_up_intermediate_tables(spark):
    before = stored_tables(spark)
    edges = spark.range(30).selectExpr("id AS source", "id * id % 31 AS target")
    assert pagerank(spark.range(31).toDF("node"), edges).count() == 31
    assert len(stored_tables(spark) - before) == 1

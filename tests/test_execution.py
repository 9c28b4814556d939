from unittest import mock

import pytest

from spokeline import execution
from spokeline.files import Location
from spokeline.schemas import TRIP_TABLE
from spokeline.storage.store import Store


def make_mock_session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_shared_dir_is_read_from_spark_conf():
    assert (
        execution.get_shared_dir(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(make_mock_session(master, None))


def test_checkpoint_dir_is_optional_in_local_mode():
    assert execution.get_shared_dir(make_mock_session("local[2]", None))


def test_materialize_writes_to_shared_dir(spark):
    output_file = execution.materialize(spark.range(3)).inputFiles()[0]
    assert execution.get_shared_dir(spark).removeprefix("file:") in output_file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_table() -> Location:
        return Location(spark, execution.materialize(spark.range(3)).inputFiles()[0])

    existing_table = create_table()
    with execution.scratch_scope(spark):
        scoped_tables = [
            create_table(),
            *execution.run_concurrently(spark, create_table),
        ]
        assert all(table.exists() for table in scoped_tables)
    assert existing_table.exists() and create_table().exists()
    assert not any(table.exists() for table in scoped_tables)


def test_scratch_store_database_is_dropped_on_scope_exit(spark):
    with execution.scratch_scope(spark):
        store = Store.scratch(spark)
        store.table(TRIP_TABLE).create()
        assert spark.catalog.databaseExists(store.database)
    assert not spark.catalog.databaseExists(store.database)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert execution.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)

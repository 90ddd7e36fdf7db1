"""Test the storage layer: atomic publishing, schema validation and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railgauge import runtime
from railgauge.sources.inputs import InputFolder
from railgauge.sources.schemas import SchemaError
from tests.support import InjectedFailure, assert_same_rows, to_sorted_tuples


def test_append_is_idempotent_per_load_id(spark, warehouse):
    table = warehouse.side_table("numbers")
    assert [
        table.append(spark.range(n), load_id)
        for n, load_id in [(3, "a"), (9, "a"), (0, "b"), (1, "c")]
    ] == [3, 3, 0, 1]
    assert to_sorted_tuples(table.read()) == [(0,), (0,), (1,), (2,)]
    assert (table.row_count(), table.load_ids()) == (4, ["a", "b", "c"])


def test_uncommitted_load_is_not_visible_to_readers(spark, warehouse, crash):
    table = warehouse.side_table("numbers")
    table.append(spark.range(1), "a")
    crash("load=b")
    with pytest.raises(InjectedFailure):
        table.append(spark.range(5), "b")
    assert table.read().count() == spark.read.parquet(table.folder.path).count() == 1


def test_append_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.side_table("numbers").append(spark.range(1), "../elsewhere")


def test_failed_replace_keeps_previous_version(spark, warehouse):
    def fail_verification(_):
        raise InjectedFailure

    table = warehouse.mart("numbers")
    table.replace(spark.range(2), notes={"run": 1})
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('bad row'), id) AS id")
        )
    with pytest.raises(InjectedFailure):
        table.replace(spark.range(7), notes={"run": 2}, verify=fail_verification)
    assert (to_sorted_tuples(table.read()), table.notes()) == ([(0,), (1,)], {"run": 1})


def test_reader_snapshot_is_isolated_from_new_versions(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(1))
    snapshot_df = table.read()
    for num_rows in range(2, 12):
        table.replace(spark.range(num_rows, numPartitions=1))
    assert (snapshot_df.count(), table.read().count()) == (1, 11)


def test_upsert_treats_null_keys_as_equal(spark, warehouse):
    table = warehouse.mart("values")
    for rows in ([(None, 1), ("a", 1)], [(None, 2), ("b", 2)]):
        table.upsert(spark.createDataFrame(rows, "key string, value int"), ["key"])
    assert to_sorted_tuples(table.read()) == [(None, 2), ("a", 1), ("b", 2)]


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"holiday_date": ["2024-01-01"]}), tmp_path / "public_holidays.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="holiday_date should be date but is string; holiday_name .* missing",
    ):
        InputFolder(spark, str(tmp_path)).verify("public_holidays")


def test_fingerprint_changes_only_when_table_files_change(landing):
    initial_fingerprint = landing.inputs.fingerprint("trips")
    landing.add("stations", [{}])
    assert landing.inputs.fingerprint("trips") == initial_fingerprint
    landing.add("trips", [{}])
    assert landing.inputs.fingerprint("trips") != initial_fingerprint


def make_fake_session(master, configured_dir):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        runtime.get_shared_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert runtime.get_shared_folder(make_fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_session("yarn", None))


@pytest.mark.parametrize(
    "other", [[(1, 2.1)], [(1, None)], [(2, 2.0)], [(1, 2.0)] * 2, []]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)

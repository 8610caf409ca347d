from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, list_data_files, table
from tillroll.sources import files
from tillroll.sources.scratch import (
    materialize,
    materialized,
    release_materialized,
    create_scratch_folder,
)
from tillroll.sources.tables import (
    GoldTable,
    SchemaMismatch,
    read_table,
    replace_partitions,
    replace_table,
)

SCHEMA = "id int, name string"


@pytest.fixture
def stored(spark, tmp_path):
    gold = GoldTable(spark, (tmp_path / "table").as_uri())
    gold.replace_rows(table(spark, [(1, "old")], SCHEMA))
    return gold


def with_failing_column(df):
    return df.withColumn("name", F.raise_error("made to fail").cast("string"))


@pytest.mark.parametrize(
    "schema, row, culprit",
    [
        ("id int, name string, note string", (2, "new", "x"), "note"),
        ("id bigint, name string", (2, "new"), "id"),
        ("id int", (2,), "name"),
    ],
)
def test_schema_mismatch_is_rejected_with_column_name(
    spark, stored, schema, row, culprit
):
    with pytest.raises(SchemaMismatch, match=f"'{culprit}'"):
        stored.replace_rows(table(spark, [row], schema))
    assert collect_multiset(stored.read()) == {(1, "old"): 1}


def test_columns_match_by_name_unless_schema_is_replaced(spark, stored):
    reordered_df = table(spark, [("new", 2)], "name string, id int")
    assert collect_multiset(stored.replace_rows(reordered_df)) == {(2, "new"): 1}
    stored.replace(reordered_df)
    assert collect_multiset(stored.read()) == {("new", 2): 1}


def test_failed_write_preserves_existing_rows(spark, stored):
    with pytest.raises(Exception, match="made to fail"):
        stored.replace(with_failing_column(spark.range(3)))
    assert collect_multiset(stored.read()) == {(1, "old"): 1}


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    gold = GoldTable(spark, str(tmp_path / "table"))
    with pytest.raises(Exception, match="made to fail"):
        gold.replace(with_failing_column(spark.range(3)))
    assert not gold.exists()
    assert gold.replace_rows(spark.range(3)).count() == 3


def test_replace_supports_self_overwrite_and_empty_input(stored):
    assert collect_multiset(
        stored.replace(stored.read().withColumn("id", F.col("id") + 1))
    ) == {(2, "old"): 1}
    stored.replace(stored.read().filter("id < 0"))
    assert stored.read().isEmpty() and stored.read().columns == ["id", "name"]
    assert collect_multiset(
        stored.replace_rows(table(stored.spark, [(3, "new")], SCHEMA))
    ) == {(3, "new"): 1}


def test_plain_parquet_read_has_no_extra_columns(spark, stored):
    stored.replace(table(spark, [(2, "new")], SCHEMA))
    assert collect_multiset(spark.read.parquet(stored.uri)) == {(2, "new"): 1}


def test_failed_load_preserves_existing_bronze_table(spark, tmp_path):
    uri = str(tmp_path / "bronze")
    replace_table(spark.range(3), uri)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(with_failing_column(spark.range(5)), uri)
    assert spark.read.parquet(uri).count() == 3


@pytest.mark.parametrize("renames, survivor", [(0, "old"), (1, "old"), (2, "new")])
def test_writer_crash_during_swap_leaves_consistent_table(
    spark, stored, monkeypatch, renames, survivor
):
    remaining_renames = [None] * renames
    original_rename = files.rename

    def failing_rename(*args):
        if not remaining_renames:
            raise OSError("made to fail")
        remaining_renames.pop()
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(files, "rename", failing_rename)
        stored.replace(table(spark, [(1, "new")], SCHEMA))
    assert stored.exists() and collect_multiset(read_table(spark, stored.uri)) == {
        (1, survivor): 1
    }
    stored.replace_rows(stored.read().withColumn("id", F.lit(2)))
    assert collect_multiset(spark.read.parquet(stored.uri)) == {(2, survivor): 1}


def test_replace_refuses_to_overwrite_delta_table(spark, tmp_path):
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(FileExistsError):
        GoldTable(spark, str(tmp_path)).replace(spark.range(5))


def test_only_materialized_dataframes_can_be_released(spark, stored):
    materialized_df = materialize(stored.read())
    scratch_files = materialized_df.inputFiles()
    release_materialized(materialized_df)
    assert not any(files.exists(spark, file) for file in scratch_files)
    with pytest.raises(KeyError):
        release_materialized(stored.read())


def test_materialized_job_deletes_intermediates_but_keeps_input_and_result(spark):
    intermediate_files = []

    @materialized
    def duplicate_rows(df):
        intermediate_df = materialize(df.union(df))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    source_df = materialize(spark.range(3))
    assert (
        duplicate_rows(duplicate_rows(source_df)).count() == 12
        and source_df.count() == 3
    )
    assert intermediate_files and not any(
        files.exists(spark, file) for file in intermediate_files
    )


def test_replaces_only_written_and_expected_partitions(spark, tmp_path):
    replace_partitions(
        table(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA), str(tmp_path), "name"
    )
    files_before = list_data_files(tmp_path / "name=a")
    replace_partitions(
        table(spark, [(4, "b")], SCHEMA), str(tmp_path), "name", ["b", "c"]
    )
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == {
        (1, "a"): 1,
        (4, "b"): 1,
    }
    assert list_data_files(tmp_path / "name=a") == files_before


def test_replace_table_ignores_session_dynamic_partition_overwrite(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row in [(1, "a"), (2, "b")]:
        result_df = replace_table(
            table(session, [row], SCHEMA), str(tmp_path), ["name"]
        )
    assert collect_multiset(result_df) == {(2, "b"): 1}


def test_materialize_writes_to_configured_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (spark.conf.get("spark.checkpoint.dir", None) or "tillroll-") in file


def test_cluster_without_checkpoint_directory_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

from __future__ import annotations

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from hailstar.concurrency import run_concurrently
from hailstar.sources import csv_export, files, scratch
from hailstar.sources.literals import create_literal_df
from hailstar.sources.table import Table
from tests.compare import records
from tests.rows import data_files
from tests.stops import InjectedFailure, inject_failure


@pytest.fixture
def table(spark, tmp_path) -> Table:
    df = create_literal_df(
        spark, [(1, 10), (2, 20), (3, 30)], "part INT, amount BIGINT"
    )
    return Table(spark, str(tmp_path), ("part",)).overwrite(df)


def content(table: Table) -> list[tuple]:
    return sorted(records(table.read()))


def add_one(stored):
    return stored.withColumn("amount", col("amount") + 1)


def test_empty_table_preserves_schema(table):
    empty_df = table.overwrite(
        create_literal_df(table.spark, [], "part INT, amount BIGINT")
    ).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("part", "int"), ("amount", "bigint")],
        0,
    )


def test_externally_written_parquet_directory_is_readable(spark, tmp_path):
    path = str(tmp_path / "plain")
    assert not Table(spark, path).exists()
    spark.range(3).write.parquet(path)
    assert content(Table(spark, path)) == [(0,), (1,), (2,)]


def test_replace_partitions_modifies_only_specified_partitions(table, tmp_path):
    files_before = data_files(tmp_path / "part=3")
    df = create_literal_df(table.spark, [(1, 11)], "part INT, amount BIGINT")
    table.replace_partitions(df, covering=[(1,), (2,), (9,)])
    assert content(table) == [(1, 11), (3, 30)]
    assert data_files(tmp_path / "part=3") == files_before


def test_schema_evolution_null_fills_new_columns_and_rejects_type_changes(table):
    table.append(create_literal_df(table.spark, [(3, "late")], "part INT, note STRING"))
    assert set(records(table.read([(3,)]))) == {(3, 30, None), (3, None, "late")}
    with pytest.raises(ValueError, match="amount"):
        table.append(
            create_literal_df(table.spark, [(3, "x")], "part INT, amount STRING")
        )


def test_append_ignores_uncommitted_files_from_killed_write(table, tmp_path):
    stale_task_dir = tmp_path / "_temporary/0/task_202401010000_0001_m_000000"
    shutil.copytree(tmp_path / "part=1", stale_task_dir / "part=4")
    table.append(create_literal_df(table.spark, [(4, 40)], "part INT, amount BIGINT"))
    assert records(table.read([(4,)])) == [(4, 40)]


def test_revise_is_idempotent_for_same_change_id(table, tmp_path):
    for _ in range(2):
        table.revise([(1,), (2,)], add_one, "raise")
    assert content(table) == [(1, 11), (2, 21), (3, 30)]
    assert not list(tmp_path.glob("_staging*"))


@pytest.mark.parametrize("step", ["overwrite", "replace_partitions"])
@pytest.mark.parametrize("after", [False, True])
def test_interrupted_revise_completes_on_retry(table, step, after):
    with inject_failure(Table, step, after), pytest.raises(InjectedFailure):
        table.revise([(1,)], add_one, "raise")
    table.revise([(1,)], add_one, "raise")
    assert content(table) == [(1, 11), (2, 20), (3, 30)]


def test_recover_restores_partition_lost_during_publish(table, tmp_path):
    with inject_failure(Table, "replace_partitions"), pytest.raises(InjectedFailure):
        table.revise([(1,)], add_one, "raise")
    for path in (tmp_path / "part=1").glob("*.parquet"):
        path.unlink()
    table.recover()
    assert content(table) == [(1, 11), (2, 20), (3, 30)]


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "note").write_text('{"rows": ')
    assert files.read_json(spark, str(tmp_path / "note")) is None


def test_csv_report_round_trip_is_lossless(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        'a, "b"',
        " pad ",
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        '\\"',
        "#x",
    ]
    names += ['""', '"', "null", "Ve\u0301lmara", "V\u00e9lmara", "tab\t", "x" * 5000]
    rows = [(name, i / 3) for i, name in enumerate(names)]
    report = create_literal_df(spark, rows, "name STRING, share DOUBLE").orderBy(
        desc("share")
    )

    csv_export.write_report(report.limit(2), str(tmp_path), "names")
    path = csv_export.write_report(report, str(tmp_path), "names")

    expected = [
        (row_number, *row) for row_number, row in enumerate(reversed(rows), start=1)
    ]
    assert records(csv_export.read_report(spark, path, report.schema)) == expected
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["names.csv"]
    text = (tmp_path / "names.csv").read_text(encoding="utf-8")
    assert text.startswith("NAME,SHARE\n") and text.endswith("\n,0.0\n")


def test_empty_csv_report_includes_header(spark, tmp_path):
    csv_export.write_report(
        create_literal_df(spark, [], "name STRING"), str(tmp_path), "none"
    )
    assert (tmp_path / "none.csv").read_text() == "NAME\n"


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert paths and all(checkpoint_dir in path for path in paths)


def test_workspace_cleans_up_only_its_own_scratch_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark):
        [workspace_df] = run_concurrently(spark, scratch.materialize, [spark.range(3)])
        assert workspace_df.count() == 3
    assert not any(files.exists(spark, path) for path in workspace_df.inputFiles())
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, getLocalProperty={}.get, master="yarn"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")

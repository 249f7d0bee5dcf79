"""Tests for file readers, scratch storage and versioned tables."""

import csv
from random import Random
from types import SimpleNamespace

import pytest

from crashlake.sources import files, scratch
from crashlake.sources.delimited import (
    FileProfile,
    UnclosedQuoteError,
    profile_files,
    read_delimited,
    read_file,
)
from crashlake.sources.literal import create_local_df
from crashlake.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows, list_parquet_files


def test_line_numbers_preserve_file_order_across_splits(spark, configure, tmp_path):
    (tmp_path / "long.csv").write_text(
        "n;x\n" + "".join(f"{n};\n" for n in range(5000))
    )
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    df = read_delimited(spark, str(tmp_path / "long.csv"))
    assert df.rdd.getNumPartitions() > 20
    assert [int(n) for _, n in collect_sorted_rows(df, "line_no", "n")] == list(
        range(5000)
    )


def test_profile_files_detects_multiline_fields_and_empty_files(spark, tmp_path):
    contents = {
        "plain.csv": 'a\n"x ""y"" z"\n',
        "two lines.csv": 'a\n"x\ny"\n',
        "header.csv": "a\n\n",
        "void.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    profiles = profile_files(spark, [str(tmp_path / name) for name in contents])
    assert profiles == [
        FileProfile(True, False),
        FileProfile(True, True),
        FileProfile(),
        FileProfile(),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_multiline_quoted_fields_across_splits(
    spark, configure, tmp_path, ending
):
    rng = Random(1)
    rows = [
        (
            str(n),
            "x" + "".join(rng.choices(['"', ";", "\n", "\r\n", "é", " "], k=n % 9)),
        )
        for n in range(1500)
    ]
    rows[700] = "700", "a cell that spans many splits\n" * 200
    with (tmp_path / "long.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=";", lineterminator=ending).writerows(
            [("n", "the text"), *rows]
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert spark.read.text(str(tmp_path / "long.csv")).rdd.getNumPartitions() > 20
    df = read_file(spark, str(tmp_path / "long.csv"))
    assert [
        row[1:] for row in collect_sorted_rows(df, "line_no", "n", "the text")
    ] == rows


def test_quote_in_unquoted_field_is_read_as_literal(spark, configure, tmp_path):
    (tmp_path / "stray.csv").write_text('n;x\n0;12" wheel\n' + "1;\n" * 5000)
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    df = read_file(spark, str(tmp_path / "stray.csv"))
    assert df.rdd.getNumPartitions() > 10
    assert collect_sorted_rows(df.groupBy("x").count()) == [
        (None, 5000),
        ('12" wheel', 1),
    ]


@pytest.mark.parametrize("rest", ["", '2;"quoted"\n3;\n'])
def test_unclosed_quote_raises_error_with_filename(spark, configure, tmp_path, rest):
    (tmp_path / "open.csv").write_text('n;x\n0;"never closed\n' + "1;\n" * 2000 + rest)
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    with pytest.raises(UnclosedQuoteError, match="open.csv"):
        read_file(spark, str(tmp_path / "open.csv"))


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch.create_scratch_folder(spark, "x").startswith(
        scratch.ensure_checkpoint_dir(spark)
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


class TestVersionedTable:
    SCHEMA = "year int, x string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, "year")
        table.replace(
            create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], self.SCHEMA),
            [1, 2, 3],
        )
        return table

    def test_overwrites_or_clears_only_specified_partitions(self, spark, table):
        table.replace(
            create_local_df(spark, [(1, "new"), (3, "unwanted")], self.SCHEMA), [1, 2]
        )
        assert collect_sorted_rows(table.read()) == [(1, "new"), (3, "c")]

    def test_failure_before_manifest_commit_leaves_table_unchanged(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(files, "publish_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(create_local_df(spark, [(1, "new")], self.SCHEMA), [1, 2])
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]

    def test_cleans_up_old_versions_from_current_run_only(self, spark, table, tmp_path):
        first_run_files = list_parquet_files(tmp_path)
        reopened_table = VersionedTable(spark, table.path, self.SCHEMA, "year")
        for _ in range(5):
            reopened_table.replace(
                reopened_table.read([1]).selectExpr("year", "x || '+' AS x"), [1]
            )
        assert collect_sorted_rows(reopened_table.read([1])) == [(1, "a+++++")]
        assert (
            first_run_files <= list_parquet_files(tmp_path)
            and len(list_parquet_files(tmp_path) - first_run_files) == 2
        )

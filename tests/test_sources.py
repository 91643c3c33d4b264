"""Tests for delimited file I/O, output folders and stored tables."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from closingbell import schemas
from closingbell.sources import delimited, scratch
from closingbell.sources.folders import OutputFolder, SharedPath
from closingbell.sources.stored import BatchedTable, StoredTable
from tests.support import Stop, assert_same_rows, make_df, settings, stopping


@pytest.mark.parametrize("sep", [",", ";", ", "])
def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path, sep):
    rng = random.Random(1)

    def make_random_text():
        # Use the characters most likely to break CSV quoting, escaping or encoding.
        return "".join(
            rng.choices("a \"';,\n\r\t\0\\#é\ufeff\U0001f600", k=rng.randint(1, 5))
        )

    rows = [
        (
            make_random_text(),
            rng.random() * 10 ** rng.randint(-30, 30),
            rng.getrandbits(63),
            make_random_text(),
        )
        for _ in range(3_000)
    ]
    rows += [
        (None, None, None, None),
        ("NA", 0.0, -1, "null"),
        ("x" * 50_000, None, None, "N/A"),
    ]
    source_df = make_df(
        spark, rows, "first string, price double, volume long, last string"
    )

    written_df = delimited.write_csv(source_df, str(tmp_path / "files"), sep)

    assert sorted(map(tuple, written_df.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    file = tmp_path / "large.csv"
    file.write_text("id;name\n" + "".join(f'{i};"a ""b"""\n' for i in range(1_000)))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = delimited.read_curated_csv(spark, str(file))
        assert df.rdd.getNumPartitions() == 5
        assert df.groupBy("name").count().collect() == [('a "b"', 1_000)]


def test_curated_reader_rejects_raw_quote_schema(spark, tmp_path):
    file = tmp_path / "raw.csv"
    file.write_text(";".join(schemas.RAW_QUOTES.names) + "\nA;1;1;1;1;1;1;2024-01-02\n")

    with pytest.raises(Exception, match="header in raw.csv does not conform"):
        delimited.read_curated_csv(spark, str(file), schemas.QUOTES).collect()


def test_output_path_cannot_overlap_input_path(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path), [str(tmp_path / "quotes" / "2024.csv")])

    with pytest.raises(ValueError, match="overlaps"):
        folder.claim("quotes")
    assert folder.claim("quotes_2").endswith("/quotes_2")


def test_output_overwrites_only_library_owned_paths(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.claim("ours")
    for name in ("ours", "theirs"):
        (tmp_path / name).mkdir()

    assert folder.claim("ours")
    with pytest.raises(FileExistsError):
        folder.claim("theirs")
    with pytest.raises(ValueError, match="cannot name"):
        folder.claim("../elsewhere")


def test_publish_archives_previous_output(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    for row_count in (3, 5):
        folder.publish(spark.range(row_count), "result")

    [archived_path] = (tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3
    assert spark.read.parquet(folder.claim("result")).count() == 5


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_failed_write_preserves_previous_output(spark, tmp_path, kind):
    def publish(df):
        folder = OutputFolder(spark, str(tmp_path))
        if kind == "csv":
            return delimited.publish_csv(df, folder, "result")
        return folder.publish(df, "result")

    publish(spark.range(3))
    with pytest.raises(Exception, match="half way"):
        publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('half way')) AS id")
        )

    assert spark.read.load(f"{tmp_path}/result", kind, header=True).count() == 3
    assert not list((tmp_path / "_drafts").iterdir())


def test_append_rewrites_partial_batch_and_skips_committed_batch(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in (0, 1):
        table.append(spark.range(1), batch_id)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()

    for batch_id in (0, 1):
        table.append(spark.range(5, 7), batch_id)

    assert_same_rows(table.read(), [(0,), (5,), (6,)])
    assert_same_rows(table.read(before_batch=1), [(0,)])


def test_intermediate_results_use_shared_folder_and_are_cleaned_up(spark):
    with scratch.stashed(spark, spark.range(5)) as df:
        file = SharedPath(spark, df.inputFiles()[0])
        assert SharedPath(spark, scratch.get_shared_folder(spark)).holds(file)
        assert df.count() == 5
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestStoredTable:
    LAYOUT = "ticker string, year int, close double"
    ROWS = (
        ("A", 2020, 1.0),
        ("B", 2021, 2.0),
        ("C", 2021, 3.0),
        ("D", 2022, 4.0),
        ("E", None, 5.0),
    )

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(
            spark, str(tmp_path), StructType.fromDDL(self.LAYOUT), col("year")
        )
        assert not table.exists() and table.read().isEmpty()
        table.replace(make_df(spark, self.ROWS, self.LAYOUT))
        return table

    def test_upsert_rewrites_only_affected_partitions(self, spark, table):
        unaffected_files = table.read(["2020", "none"]).inputFiles()
        stale_keys_df = make_df(
            spark, [("B", 2021), ("D", 2022)], "ticker string, year int"
        )

        table.upsert(
            make_df(spark, [("B", 2021, 9.0)], self.LAYOUT),
            schemas.STOCK_YEAR_KEYS,
            stale_keys_df,
        )

        assert_same_rows(table.read(), [*self.ROWS[::2], ("B", 2021, 9.0)])
        assert table.read(["2020", "none"]).inputFiles() == unaffected_files
        unused_partitions = [
            Path(urlparse(folder).path).name for folder in table.unused_folders()
        ]
        assert unused_partitions == ["part=2021", "part=2022"]

    def test_new_reader_requires_only_latest_version(self, spark, table, tmp_path):
        table.replace(make_df(spark, self.ROWS[:1], self.LAYOUT))
        min((tmp_path / "versions").glob("*.json")).unlink()

        reader = StoredTable(spark, str(tmp_path), StructType.fromDDL(self.LAYOUT))

        assert_same_rows(reader.read(), self.ROWS[:1])
        table.replace(make_df(spark, self.ROWS[1:], self.LAYOUT))
        assert_same_rows(reader.read(), self.ROWS[1:])

    def test_interrupted_commit_leaves_table_unchanged(self, table):
        with stopping(SharedPath, "publish_text"), pytest.raises(Stop):
            table.replace(table.read().withColumn("close", lit(0.0)))
        assert_same_rows(table.read(), self.ROWS)

    def test_replace_rejects_rows_outside_target_partitions(self, spark, table):
        with pytest.raises(ValueError, match="2021"):
            table.replace(make_df(spark, [("X", 2021, 0.0)], self.LAYOUT), ["2020"])
        assert_same_rows(table.read(), self.ROWS)

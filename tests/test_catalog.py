"""Test that catalog tables are globally sorted and that a failed refresh loses no data. Failures are simulated."""

from itertools import groupby, pairwise

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cityledger import storage
from cityledger.operators.clustering import RANGE_BYTES_SETTING, in_key_ranges
from cityledger.plans.deliveries import complaint_history_ordered_load
from cityledger.plans.transactions import pattern_transactions_strict
from cityledger.sources import catalog, patterns
from cityledger.sources.catalog import DATABASE_SETTING, Database
from cityledger.sources.manifest import TASK_BYTES_SETTING
from tests.building import numbered_lines, write_tables
from tests.comparing import assert_same_rows, assert_same_table, table_to_rows
from tests.sessions import session_with_settings

PARAMETRIZE_DATABASE = pytest.mark.parametrize(
    "settings", [{}, {DATABASE_SETTING: "town"}], ids=["own folder", "named"]
)


def test_append_writes_files_with_disjoint_key_ranges(large_spark, tmp_path):
    df = large_spark.range(30_000, numPartitions=5).selectExpr(
        "md5(string(id % 9000)) AS key", "id"
    )
    table = Database(large_spark, str(tmp_path)).append("hashes", df)
    assert_same_rows(table, table_to_rows(df))
    file_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics
        for path in tmp_path.glob("hashes/*/part-*")
    ]
    key_ranges = sorted((stats.min, stats.max) for stats in file_stats)
    assert len(key_ranges) == 8 and all(
        lower[1] < upper[0] for lower, upper in pairwise(key_ranges)
    )
    assert max(stats.num_values for stats in file_stats) < 30_000 / 6


@pytest.mark.parametrize(
    "settings", [{}, {DATABASE_SETTING: "village"}], ids=["own folder", "named"]
)
def test_reorder_globally_sorts_appended_batches(spark, tmp_path, settings):
    def count_files_covering_key(df) -> int:
        ranges_df = df.groupBy("_metadata.file_path").agg(
            F.expr("7000 BETWEEN min(id) AND max(id) AS holds")
        )
        return ranges_df.filter("holds").count()

    spark = session_with_settings(spark, {**settings, RANGE_BYTES_SETTING: "1"})
    database = Database(spark, str(tmp_path))
    for batch in range(3):
        appended_df = database.append("numbers", spark.range(batch, 9000, 3))
    assert count_files_covering_key(appended_df) == 3
    sorted_df = database.reorder("numbers")
    assert count_files_covering_key(sorted_df) == 1 < len(sorted_df.inputFiles())
    assert_same_rows(sorted_df, [(number,) for number in range(9000)])


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("hot", ["NULL", "700", "99999"])
def test_range_partitioning_handles_key_skew(large_spark, whole_keys, hot):
    df = large_spark.range(60_000, numPartitions=8).selectExpr(
        f"if(id % 40 = 0, id div 40, {hot}) AS key"
    )
    with in_key_ranges(df, whole_keys) as sorted_df:
        partitioned_rows = table_to_rows(
            sorted_df.selectExpr("spark_partition_id()", "coalesce(key, -1)")
        )
    keys = [key for _, key in partitioned_rows]
    partitions = [
        [key for _, key in group]
        for _, group in groupby(partitioned_rows, lambda row: row[0])
    ]
    assert (
        len(keys) == 60_000
        and keys == sorted(keys)
        and max(len(set(partition)) for partition in partitions) < 500
    )
    if whole_keys:
        assert all(lower[-1] < upper[0] for lower, upper in pairwise(partitions))
    else:
        assert max(map(len, partitions)) < 25_000


@PARAMETRIZE_DATABASE
def test_failed_refresh_preserves_existing_rows(spark, tmp_path, monkeypatch, settings):
    def fail(*_):
        raise OSError("a made-up outage")

    spark = session_with_settings(spark, settings)
    database = Database(spark, str(tmp_path))
    database.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        database.replace(
            "numbers",
            spark.range(99).selectExpr("if(id < 98, id, raise_error('bad row')) AS id"),
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        table_cls = catalog._ManagedTable
        original_rename = catalog._ManagedTable._rename
        patch.setattr(storage, "publish_json", fail)
        patch.setattr(
            table_cls,
            "_rename",
            lambda *args: (fail if "loading" in args[1] else original_rename)(*args),
        )
        database.replace("numbers", spark.range(50, 60))
    assert database.has("numbers") and sorted(
        table_to_rows(database.read("numbers"))
    ) == [(0,), (1,), (2,)]
    for word in ("other columns", "the same columns"):
        assert table_to_rows(
            database.replace("numbers", spark.sql(f"SELECT '{word}' AS word"))
        ) == [(word,)]
    assert [table.name for table in spark.catalog.listTables(database.name)] == [
        "numbers"
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_loads_single_csv_export_into_sorted_table(request, spark, data, tmp_path):
    tables = request.getfixturevalue(data)
    spark = session_with_settings(spark, {TASK_BYTES_SETTING: "200000"})
    csv_path = tmp_path / "complaints.csv"
    out_dir = f"{tmp_path}/out"
    duckdb.read_parquet(f"{tables.folder}/complaints.parquet").write_csv(
        str(csv_path), header=True
    )
    loaded_df = complaint_history_ordered_load(spark, tmp_path, out_dir)
    assert loaded_df.dtypes[-2:] == [("file_no", "int"), ("file_row", "bigint")]
    nullif_exprs = ", ".join(
        f"nullif({name}, '') AS {name}"
        for name, dtype in loaded_df.dtypes
        if dtype == "string"
    )
    expected = tables.query(f"SELECT * REPLACE ({nullif_exprs}) FROM complaints")
    assert_same_table(loaded_df.drop("file_no", "file_row"), expected)

    row_positions = sorted(
        table_to_rows(loaded_df.select("file_no", "file_row", "cmplnt_num"))
    )
    stored_keys = (
        pq.read_table(path)["cmplnt_num"].to_pylist()
        for path in tmp_path.glob("out/database/*/rows-*/part-*")
    )
    keys_per_file = sorted(filter(None, stored_keys))
    assert row_positions == [
        (file_no, *row)
        for file_no, keys in enumerate(keys_per_file, 1)
        for row in enumerate(keys, 1)
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert len(keys_per_file) > 3 and all(
        lower[-1] < upper[0] for lower, upper in pairwise(keys_per_file)
    )

    csv_path.write_bytes(csv_path.read_bytes() + b"not a complaint\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        complaint_history_ordered_load(spark, tmp_path, out_dir)
    assert_same_table(
        Database(spark, f"{out_dir}/database").read("complaint_history"), expected
    )


def test_strict_load_sorts_raw_lines_before_splitting_fields(
    any_spark, tmp_path, monkeypatch
):
    def spy_in_key_ranges(df, *args):
        sort_input_columns.extend(df.columns)
        return in_key_ranges(df, *args)

    sort_input_columns = []
    monkeypatch.setattr(catalog, "in_key_ranges", spy_in_key_ranges)
    # Synthetic lines covering duplicates, a missing delimiter, empty fields, and too few or too many fields.
    data_lines = [
        "b,1",
        "b,1",
        "b c,2",
        "no comma",
        ",",
        ",x,,y",
        "é, 1 ,2",
        "z" + ",9" * 14,
    ]
    data_lines += [f"{number * 7 % 40},{number}" for number in range(60)]
    file_lines = [
        "before,1",
        f"{patterns.BEGIN} - FAN",
        None,
        " ",
        *(f" {line}\t" for line in data_lines),
        patterns.END,
        "after",
    ]
    data_dir = write_tables(
        tmp_path / "data", pattern_lines=numbered_lines("a.txt", file_lines)
    )
    table = pattern_transactions_strict(any_spark, data_dir, f"{tmp_path}/out")

    assert sort_input_columns == ["ts_text", "line_text", "attempt_type"]
    assert table.columns == [*patterns.FIELDS, "attempt_type"]
    assert_same_rows(
        table, [(*(line.split(",") + [None] * 10)[:11], "FAN") for line in data_lines]
    )
    files = sorted(tmp_path.glob("out/database/attempt_transactions/*/part-*"))
    keys = [key for path in files for key in pq.read_table(path)["ts_text"].to_pylist()]
    assert keys == sorted(line.split(",")[0] for line in data_lines)

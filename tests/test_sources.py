"""Round-trip tests for file sources and tables. Malformed inputs are synthetic."""

import json

import pytest

from cityledger import storage
from cityledger.sources.catalog import DATABASE_SETTING, Database, with_file_positions
from cityledger.sources.csv import UNPARSED_COLUMN, read_csv, write_csv
from cityledger.sources.datasets import load
from cityledger.sources.files import read_binary_files, read_text_lines
from cityledger.sources.geojson import read_features, write_features
from cityledger.sources.manifest import TASK_BYTES_SETTING
from tests.awkward import EDGE_CASE_TEXTS
from tests.building import frame, write_rows
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import session_with_settings

NOTE_ROWS = list(enumerate(EDGE_CASE_TEXTS))


def test_csv_round_trip_preserves_text_but_reads_empty_string_as_null(spark, tmp_path):
    write_csv(frame(spark, NOTE_ROWS, "number INT, note TEXT"), f"{tmp_path}/notes")
    expected = [(number, note or None) for number, note in NOTE_ROWS]
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/notes", "number INT, note STRING"), expected
    )
    assert read_csv(spark, f"{tmp_path}/notes").dtypes == [
        ("number", "int"),
        ("note", "string"),
    ]


def test_csv_reader_reports_header_mismatch_and_malformed_rows(spark, tmp_path):
    (path := tmp_path / "notes.csv").write_text("number,note\n1,fine\nx,broken\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(path), "note STRING, number STRING").collect()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), "number INT, note STRING").collect()
    df = read_csv(spark, str(path), "number INT, note STRING", keep_malformed=True)
    assert_same_rows(
        df.select("number", "note", UNPARSED_COLUMN),
        [(1, "fine", None), (None, "broken", "x,broken")],
    )


def test_every_geojson_file_is_a_feature_collection(spark, tmp_path):
    point = '{"type":"Point","coordinates":[1.5,2]}'
    rows = [(*note, point if note[0] % 2 else None) for note in NOTE_ROWS]
    write_features(
        frame(spark, rows, "number INT, note TEXT, geometry TEXT"), f"{tmp_path}/layer"
    )
    collections = [
        json.loads(path.read_bytes()) for path in tmp_path.glob("layer/part-*")
    ]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    assert sum(len(collection["features"]) for collection in collections) == len(rows)
    assert_same_rows(
        read_features(spark, f"{tmp_path}/layer", "number INT, note STRING"), rows
    )


@pytest.mark.parametrize("split_bytes", ["200", "134217728"])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    files = {
        "long.txt": [f"line {n} é" * (n % 4) for n in range(150)],
        "a b/c+d.txt": ["x\ry", "", "last"],
    }
    (tmp_path / "a b").mkdir()
    for line_ending, (name, lines) in zip(("\n", "\r\n"), files.items()):
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    session = session_with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            TASK_BYTES_SETTING: split_bytes,
        },
    )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(read_text_lines(session, str(tmp_path)), expected)
    assert sorted(
        row[0] for row in table_to_rows(read_binary_files(session, str(tmp_path)))
    ) == sorted(files)


def test_all_data_files_are_read_separately_except_multipart_text(spark, tmp_path):
    names = [
        "march/part-1.txt",
        "march/part-2.txt",
        "_late.txt",
        "march/.b.txt",
        "_old/deep/c.txt",
        "x.pieces/part-0",
    ]
    for name in [
        *names,
        "x.pieces/part-1",
        "_SUCCESS",
        "march/.part-1.txt.gone.crc",
        "_temporary/0/_half.txt",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes("\ufeffé\r\nb\n".encode())
    expected_lines = [
        (name.replace(".pieces/part-0", ""), *line)
        for name in names
        for line in enumerate("éb", 1)
    ]
    assert_same_rows(
        read_text_lines(spark, str(tmp_path)),
        [*expected_lines, ("x", 3, "é"), ("x", 4, "b")],
    )
    expected_files = [
        (name, "\ufeffé\r\nb\n".encode()) for name in [*names, "x.pieces/part-1"]
    ]
    assert_same_rows(read_binary_files(spark, str(tmp_path)), expected_files)


def test_csv_dataset_columns_are_resolved_by_header(spark, tmp_path):
    spark = session_with_settings(spark, {TASK_BYTES_SETTING: "100"})
    csv_body = "".join(f"x,{camera_id},2.5,1.5,gate\n" for camera_id in range(40))
    (tmp_path / "cameras.csv").write_text(
        f"Extra, CAMERA_ID ,longitude,latitude,camera_name\n{csv_body}"
    )
    cameras_df = load(spark, tmp_path, "cameras")
    assert_same_rows(
        cameras_df, [(camera_id, "gate", 1.5, 2.5) for camera_id in range(40)]
    )
    assert cameras_df.selectExpr("spark_partition_id()").distinct().count() > 1
    (tmp_path / "cameras.csv").write_text("camera_id,latitude\n")
    with pytest.raises(ValueError, match="lacks the columns camera_name, longitude"):
        load(spark, tmp_path, "cameras")


def test_load_uses_first_directory_containing_dataset(spark, tmp_path):
    write_rows(tmp_path / "old/cameras.parquet", "cameras", [{"camera_id": 1}])
    (tmp_path / "cameras.csv").write_text(
        "camera_id,camera_name,latitude,longitude\n2,,,\n"
    )
    assert (
        load(spark, [f"{tmp_path}/none", str(tmp_path), f"{tmp_path}/old"], "cameras")
        .first()
        .camera_id
        == 2
    )
    with pytest.raises(FileNotFoundError, match="arrests"):
        load(spark, tmp_path, "arrests")


@pytest.mark.parametrize(
    "settings",
    [{}, {DATABASE_SETTING: "spark_catalog.city"}],
    ids=["own folder", "named"],
)
def test_catalog_tables_append_replace_and_cast_by_name(spark, tmp_path, settings):
    spark = session_with_settings(spark, settings)
    database = Database(spark, f"{tmp_path}/database")
    df = frame(
        spark,
        [("9.5", "b"), ("NaN", "a"), (None, None)],
        "amount TEXT, name TEXT",
        partitions=1,
    )
    database.declare("typed", "name STRING, amount DOUBLE")
    file_ordered_df = with_file_positions(database.append("typed", df)).orderBy(
        "file_no", "file_row"
    )
    assert table_to_rows(file_ordered_df.select("name", "amount")) == [
        (None, None),
        ("a", None),
        ("b", 9.5),
    ]
    assert database.append("typed", df).count() == 6
    assert_same_rows(database.replace("typed", df), table_to_rows(df))
    assert (tmp_path / "database/typed").exists() != bool(settings)


def test_scratch_tables_are_stored_in_checkpoint_directory(spark):
    table = storage.ManagedTable(spark.range(5), total="sum(id)")
    assert table.path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    ) and table.figures == {"total": 10}
    table.discard()
    assert not storage.exists(spark, table.path)

"""Raw file readers return the same rows through mount points and from stores that only Spark's readers can access."""

import gzip
import json
import uuid
from collections.abc import Callable, Mapping

import pytest

from cityledger.sources import binary_files
from cityledger.sources.csv import read_csv
from cityledger.sources.files import read_binary_files, read_text_lines
from cityledger.sources.geojson import read_features
from cityledger.sources.manifest import TASK_BYTES_SETTING, Manifest, tasks_can_open
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import session_with_settings

NOTE_SCHEMA = "number INT, note STRING"


@pytest.fixture
def store(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes files to a new ViewFS mount, ``data``, whose parent is visible only to Hadoop."""

    def create_store(files: Mapping[str, bytes], as_link: bool = False) -> str:
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(content)
        mount_table = f"store{uuid.uuid4().hex}"
        hadoop_conf = spark._jsc.hadoopConfiguration()
        hadoop_conf.setBoolean("fs.viewfs.mount.links.as.symlinks", as_link)
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./above/data", tmp_path.as_uri()
        )
        return f"viewfs://{mount_table}/above"

    return create_store


def test_tasks_read_mounted_store_directly(spark, store):
    root = (
        store({"a.csv": b"number,note\n1,x\n", "_late.csv": b"number,note\n2,y\n"})
        + "/data"
    )
    assert tasks_can_open(spark, root)
    assert_same_rows(read_csv(spark, root, NOTE_SCHEMA), [(1, "x"), (2, "y")])
    assert_same_rows(read_csv(spark, f"{root}/a.csv", NOTE_SCHEMA), [(1, "x")])
    assert_same_rows(
        read_text_lines(spark, root).filter("line_no = 2"),
        [("a.csv", 2, "1,x"), ("_late.csv", 2, "2,y")],
    )


def test_csv_files_in_hadoop_only_store_are_staged_and_split(spark, store):
    content = (
        "number,note\n" + "".join(f'{number},"a\nb"\n' for number in range(200))
    ).encode()
    root = store(
        {
            "a b+c%.csv": content,
            "old/packed.csv.gz": gzip.compress(content),
            "empty.csv": b"",
            "_SUCCESS": b"{}",
        }
    )
    assert not tasks_can_open(spark, root)
    df = read_csv(
        session_with_settings(spark, {TASK_BYTES_SETTING: "300"}), root, NOTE_SCHEMA
    )
    assert_same_rows(df, [(number, "a\nb") for number in range(200)] * 2)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_staged_files_preserve_size_mtime_and_digest(spark, store, tmp_path):
    root = store({"one": b"\x00\xff", "deep/two": b"2"})
    metadata_exprs = ["size", "modified div 1000000000", "digest"]
    staged_df, direct_df = (
        Manifest.of_tree(spark, path).with_digests() for path in (root, str(tmp_path))
    )
    expected = table_to_rows(
        direct_df.selectExpr("concat('data/', name)", *metadata_exprs)
    )
    assert_same_rows(staged_df.selectExpr("name", *metadata_exprs), expected)


def test_reads_geojson_text_and_binary_from_hadoop_only_store(spark, store):
    text = json.dumps(
        {"features": [{"properties": {"number": 7, "note": "é"}, "geometry": None}]}
    )
    root = store({"layer.geojson": text.encode()})
    assert table_to_rows(read_features(spark, root, NOTE_SCHEMA)) == [(7, "é", None)]
    assert table_to_rows(read_text_lines(spark, root)) == [
        ("data/layer.geojson", 1, text)
    ]
    assert table_to_rows(read_binary_files(spark, root)) == [
        ("data/layer.geojson", text.encode())
    ]


def test_lines_in_hadoop_only_store_are_numbered_across_input_splits(spark, store):
    lines = [f"line {number} é" * (number % 4) for number in range(150)]
    root = store({"long.txt": "\r\n".join(lines).encode()})
    lines_df = read_text_lines(
        session_with_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}), root
    )
    assert_same_rows(
        lines_df, [("data/long.txt", *line) for line in enumerate(lines, 1)]
    )


@pytest.mark.parametrize("read", [read_csv, read_text_lines, read_binary_files])
def test_unreadable_file_raises_error_with_file_name(spark, store, read):
    with pytest.raises(ValueError, match="data/_late.csv"):
        read(spark, store({"a.csv": b"number\n1\n", "_late.csv": b"number\n2\n"}))


def test_read_fails_when_spark_does_not_follow_symlink(spark, store):
    with pytest.raises(ValueError, match="only 0 of its 9 bytes"):
        read_csv(spark, store({"a.csv": b"number\n1\n"}, as_link=True))


def test_store_is_unreachable_when_arrow_cannot_connect(monkeypatch):
    def raise_os_error(_):
        raise OSError("a made-up missing library")

    monkeypatch.setattr(binary_files, "describe", raise_os_error)
    reachable = [
        binary_files.is_reachable(path)
        for path in ("/a", "file:/a", "hdfs://names/a", "wasb://box/a")
    ]
    assert reachable == [True, True, False, False]

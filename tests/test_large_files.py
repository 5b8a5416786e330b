"""Test that parallel reads of a CSV, GeoJSON or text file match a sequential read. Malformed inputs are synthetic."""

import csv
import gzip
import io
import json
import random

import pytest

from cityledger import storage
from cityledger.kernels.quoting import find_csv_line_ends
from cityledger.sources import binary_files
from cityledger.sources.csv import read_csv
from cityledger.sources.files import read_text_lines
from cityledger.sources.geojson import read_features
from cityledger.sources.manifest import TASK_BYTES_SETTING, Manifest
from tests.awkward import EDGE_CASE_TEXTS
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import session_with_settings

NOTE_SCHEMA = "number INT, note STRING, other STRING"
# Values that can be mistaken for records or field boundaries when a split starts inside them.
FALSE_BOUNDARY_TEXTS = [
    '1,"a",b\n2,"c",d\n',
    '"' * 41,
    "\n" * 9,
    '",\n"',
    "x\n" * 200,
    '{"features": [{',
    '\\"}]}',
    "\\" * 7,
]


def count_nonempty_partitions(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


@pytest.mark.parametrize(
    ("task_bytes", "ending"), [(97, "\r\n"), (211, "\n"), (10**8, "\r")]
)
def test_csv_rows_are_independent_of_split_boundaries(
    spark, tmp_path, task_bytes, ending
):
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    rows = [
        (number, *rng.choices(EDGE_CASE_TEXTS + FALSE_BOUNDARY_TEXTS, k=2))
        for number in range(70)
    ]
    writer = csv.writer(buffer, lineterminator=ending, quoting=csv.QUOTE_STRINGS)
    writer.writerows([("number", "note", "other"), *rows[:30]])
    buffer.write(f'-1,5" pipe,un\uffffquoted{ending}{ending}')
    writer.writerows(rows[30:])
    (path := tmp_path / "notes.csv").write_bytes(
        f"\ufeff{buffer.getvalue().removesuffix(ending)}".encode()
    )
    result_df = read_csv(
        session_with_settings(spark, {TASK_BYTES_SETTING: str(task_bytes)}),
        str(path),
        NOTE_SCHEMA,
    )
    expected = [(number, note or None, other or None) for number, note, other in rows]
    assert_same_rows(result_df, [*expected, (-1, '5" pipe', "un\uffffquoted")])


def test_parallel_csv_read_matches_spark_multiline_reader(spark, tmp_path):
    rng = random.Random(2)
    notes = [
        (
            rng.choice(EDGE_CASE_TEXTS + FALSE_BOUNDARY_TEXTS)
            if i % 30_000 < 5000
            else "plain"
        )
        for i in range(120_000)
    ]
    notes[60_000] = "7,one value,across ranges\n" * 100_000
    with open(
        path := tmp_path / "notes.csv", "w", encoding="utf-8", newline=""
    ) as file:
        rows = ((number, note, "x" * 20) for number, note in enumerate(notes))
        csv.writer(file, lineterminator="\n").writerows(
            [("number", "note", "other"), *rows]
        )
    parallel_df = read_csv(spark, str(path), NOTE_SCHEMA)
    single_task_df = spark.read.csv(
        str(path), NOTE_SCHEMA, header=True, multiLine=True, escape='"'
    )
    assert (
        count_nonempty_partitions(single_task_df)
        == 1
        < 3
        < count_nonempty_partitions(parallel_df)
    )
    assert parallel_df.toArrow().sort_by("number") == single_task_df.toArrow().sort_by(
        "number"
    )


def test_line_ends_match_csv_parser_on_random_input():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices('"",\na', k=rng.randint(0, 14)))
        reader, lines = csv.reader(
            io.StringIO(f"{text}z", newline="")
        ), f"{text}z".split("\n")
        expected = [len("\n".join(lines[: reader.line_num])) for _ in reader][:-1]
        assert (
            find_csv_line_ends(text.encode(), b"", False)[0].tolist() == expected
        ), text


def test_hidden_compressed_and_empty_csv_files_are_read_only_on_executors(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_old").mkdir()
    for number, name in enumerate(
        ["a.csv", "_late.csv", "_old/.b.csv", "packed.csv.gz"]
    ):
        content = f'number,note,other\n{number},"x\ny",\n'.encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    for name, content in {
        "empty.csv": "",
        "header only.csv": "number,note,other",
        "_SUCCESS": "{}",
    }.items():
        (tmp_path / name).write_text(content)
    opened_on_driver = []
    original_locate = binary_files._locate
    monkeypatch.setattr(
        binary_files,
        "_locate",
        lambda path: opened_on_driver.append(path) or original_locate(path),
    )
    result_df = read_csv(
        session_with_settings(spark, {TASK_BYTES_SETTING: "10"}),
        str(tmp_path),
        NOTE_SCHEMA,
    )
    assert_same_rows(result_df, [(number, "x\ny", None) for number in range(4)])
    assert opened_on_driver == []


def test_manifest_lists_wide_directory_tree_and_hashes_file_contents(spark, tmp_path):
    contents = {f"{i % 90}/deep/{i}.csv": bytes([i % 7]) * 3 for i in range(200)}
    contents |= {
        "empty": b"",
        "large": bytes(40_000_000),
        "large too": bytes(39_999_999) + b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    manifest = Manifest.of_tree(spark, str(tmp_path))
    assert (manifest.files, manifest.size) == (
        len(contents),
        sum(map(len, contents.values())),
    )
    digests = dict(table_to_rows(manifest.with_digests().select("name", "digest")))
    assert digests.keys() == contents.keys()
    assert (
        len({(digests[name], contents[name]) for name in contents})
        == len(set(digests.values()))
        == 10
    )


@pytest.mark.parametrize(
    ("task_bytes", "indent"), [(173, None), (401, 1), (10**8, None)]
)
def test_geojson_features_are_independent_of_split_boundaries(
    spark, tmp_path, task_bytes, indent
):
    shapes = [
        None,
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "Polygon", "coordinates": [[[0, 1.5]] * 9]},
    ]
    notes = list(enumerate(EDGE_CASE_TEXTS + FALSE_BOUNDARY_TEXTS))
    features = [
        {
            "type": "Feature",
            "properties": {"number": number, "note": note, "features": [{}]},
            "geometry": shape,
        }
        for (number, note), shape in zip(notes, shapes * len(notes))
    ]
    geojson = {
        "crs": {"properties": {}},
        'not "features': features[:2],
        "features": features,
        "links": features[:3],
    }
    (path := tmp_path / "layer.geojson").write_text(
        " " * 500 + json.dumps(geojson, indent=indent)
    )
    session = session_with_settings(spark, {TASK_BYTES_SETTING: str(task_bytes)})
    features_df = read_features(session, str(path), "number INT, note STRING")
    actual = table_to_rows(features_df.selectExpr("*", "spark_partition_id()"))
    expected = [(*note, feature["geometry"]) for note, feature in zip(notes, features)]
    assert_same_rows(
        [
            (number, note, json.loads(shape or "null"))
            for number, note, shape, _ in actual
        ],
        expected,
    )
    assert (len({partition_id for *_, partition_id in actual}) > 9) == (
        task_bytes < 1000
    )


@pytest.mark.parametrize("ending", ["", ', {"properties": {"note": "half'])
def test_truncated_feature_collection_raises(spark, tmp_path, ending):
    (path := tmp_path / "layer.geojson").write_text(
        '{"features": [{"properties": {"note": "whole"}}' + ending
    )
    with pytest.raises(Exception, match="is cut off|MALFORMED_RECORD"):
        read_features(spark, str(path), "note STRING").collect()


def split_lines(content: bytes) -> list[str]:
    buffer = io.StringIO(content.decode("utf-8-sig", errors="replace"), newline="\n")
    return [line.removesuffix("\n").removesuffix("\r") for line in buffer]


@pytest.mark.parametrize("task_bytes", [2, 37, 10**8])
def test_text_lines_are_independent_of_split_boundaries(spark, tmp_path, task_bytes):
    rng = random.Random(4)
    tokens = [
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b"\xff",
        "é".encode(),
        "\ufeff".encode(),
    ]
    files = {f"_{i}.txt": b"".join(rng.choices(tokens, k=i)) for i in range(12)}
    files |= {
        "[old]/.long": "\ufeff".encode() + b"x" * 45 + b"\r\r\n\n",
        "packed.gz": b"one\ntwo",
    }
    part_files = {
        f"log.pieces/part-{i}": b"".join(rng.choices(tokens, k=i % 9))
        for i in (8, 9, 10, 15)
    }
    for name, content in (files | part_files).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    lines_by_file = {name: split_lines(content) for name, content in files.items()}
    lines_by_file["log"] = [
        line for content in part_files.values() for line in split_lines(content)
    ]
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(
        read_text_lines(
            session_with_settings(spark, {TASK_BYTES_SETTING: str(task_bytes)}),
            str(tmp_path),
        ),
        expected,
    )


@pytest.mark.parametrize("name", ["early.txt", "_late.txt"])
def test_large_text_file_is_read_in_parallel_without_copying(spark, tmp_path, name):
    rng = random.Random(5)
    (path := tmp_path / name).write_text(
        "".join(f"{n} {rng.randbytes(20).hex()}\n" for n in range(1, 150_001))
    )
    df = read_text_lines(
        session_with_settings(spark, {TASK_BYTES_SETTING: "1000000"}), str(path)
    )
    assert table_to_rows(
        df.selectExpr("count(*)", "count_if(split(line_text, ' ')[0] = line_no)")
    ) == [(150_000, 150_000)]
    assert (
        count_nonempty_partitions(df) > 3
        and sum(storage.size_in_bytes(spark, file) for file in df.inputFiles())
        < 100_000
    )


def test_read_text_lines_handles_empty_directory_and_hadoop_only_codec(spark, tmp_path):
    assert table_to_rows(read_text_lines(spark, str(tmp_path))) == []
    numbers_df = spark.range(1, 301, numPartitions=3).selectExpr("concat(id, '\r')")
    numbers_df.write.text(f"{tmp_path}/log.pieces", compression="deflate")
    assert_same_rows(
        read_text_lines(spark, str(tmp_path)),
        [("log", number, str(number)) for number in range(1, 301)],
    )

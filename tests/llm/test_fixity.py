"""Tests that pages round-trip through WARC files and that fixity audits report exactly the injected corruption."""

import gzip
import io
import random
import shutil
from collections import Counter

import pyarrow as pa
import pytest

from cityledger import storage
from cityledger.llm import jobs, warc
from cityledger.llm.fixity import (
    BASELINE_FILE,
    MerkleTrees,
    audit_against_baseline,
    audit_replicas,
    write_baseline,
)
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_prose,
    with_clashing_columns,
)

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
DATE = "2024-03-01T00:00:00Z"


def records(count: int) -> list[bytes]:
    rng = random.Random(count)
    return [
        warc.build_response_record(
            None, f"http://a.example/{i}", random_prose(rng).encode(), DATE
        )
        for i in range(count)
    ]


def write_replicas(folder, name: str, **replicas: list[bytes]) -> dict[str, str]:
    for replica, replica_records in replicas.items():
        (folder / replica / "a b").mkdir(parents=True, exist_ok=True)
        (folder / replica / "a b" / name).write_bytes(b"".join(replica_records))
    return {replica: str(folder / replica) for replica in replicas}


def test_edge_case_pages_round_trip_and_replicas_match(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n",
        random_prose(random.Random(1), 20_000),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id} \r\n", body)
        for page_id, body in enumerate(bodies)
    ] + [(None, None, None)] * 2
    pages_df = with_clashing_columns(make_dataframe(spark, rows, PAGE_SCHEMA))
    written_files = warc.write_warc(
        pages_df, f"{tmp_path}/one", DATE, file_bytes=900
    ).collect()
    assert len(written_files) > 3 and sum(
        file.records for file in written_files
    ) == len(rows)
    actual_rows = []
    for file in written_files:
        data = (tmp_path / "one" / file.file).read_bytes()
        for span in warc.spans(io.BytesIO(data), compressed=True):
            body = gzip.decompress(data[span.offset : span.offset + span.length]).split(
                b"\r\n\r\n", 2
            )[2][:-4]
            actual_rows.append(
                (span.headers["warc-target-uri"], body.decode(), span.damage)
            )
    expected_rows = [
        (url.replace(" \r\n", "%20%0D%0A") if url else "about:blank", body or "", None)
        for _, url, body in rows
    ]
    assert_same_rows(actual_rows, expected_rows)
    assert_same_rows(
        warc.read_warc(spark, f"{tmp_path}/one").select("url", "html"),
        [row[:2] for row in expected_rows],
    )

    shutil.copytree(tmp_path / "one", tmp_path / "two")
    trees = MerkleTrees.of(
        spark, {name: f"{tmp_path}/{name}" for name in ("one", "two")}
    )
    assert (
        len(set(trees.roots().values())) == 1 and table_to_rows(trees.findings()) == []
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, f"{tmp_path}/one", DATE)


def test_decodes_responses_according_to_http_headers(spark, tmp_path):
    gzipped_body = gzip.compress("é".encode("latin-1"))
    header_template = b"HTTP/1.1 %d OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\n"
    chunked = b"Transfer-Encoding: chunked\r\n\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        len(gzipped_body),
        gzipped_body,
    )
    blocks = [
        header_template % 200 + chunked,
        header_template % 404 + chunked,
        header_template % 200 + b"\r\nnot packed",
        b"no response",
    ]
    record_template = (
        b"WARC/1.0\r\nWARC-Type: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    )
    warc_records = [
        record_template % (record_type, len(block), block)
        for block in blocks
        for record_type in (b"request", b"response")
    ]
    pages_df = warc.read_warc(
        spark, write_replicas(tmp_path, "x.warc", one=[b"junk", *warc_records])["one"]
    )
    assert table_to_rows(pages_df.orderBy("offset").select("html")) == [
        ("é",),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("name", ["x.warc", "x.warc.gz"])
def test_audit_locates_each_corruption_type(any_spark, tmp_path, name):
    def maybe_compress(record: bytes) -> bytes:
        return gzip.compress(record, mtime=0) if name.endswith(".gz") else record

    uncompressed = records(60)
    intact = list(map(maybe_compress, uncompressed))
    corrupted = list(intact)
    corrupted[5] = bytes(len(intact[5]))
    corrupted[20] = maybe_compress(uncompressed[20].replace(b"200 OK", b"200 Ok"))
    corrupted[30] = maybe_compress(
        uncompressed[30].replace(DATE.encode(), b"1999-01-01T00:00:00Z")
    )
    corrupted[40], corrupted[59] = b"", intact[59][:-9]
    folders = write_replicas(tmp_path, name, one=intact, two=corrupted, three=intact)

    def make_finding(index: int, problem: str) -> tuple:
        byte_range = (
            (None, None)
            if problem == "missing"
            else (sum(map(len, corrupted[:index])), len(corrupted[index]))
        )
        good_copy = (f"http://a.example/{index}", "one", sum(map(len, intact[:index])))
        return (
            "two",
            f"a b/{name}",
            problem,
            *byte_range,
            *((None,) * 3 if problem == "unreadable" else good_copy),
        )

    problems = [
        (5, "unreadable"),
        (5, "missing"),
        (20, "digest mismatch"),
        (30, "differs"),
        (40, "missing"),
    ]
    expected_rows = [
        make_finding(*problem)
        for problem in [*problems, (59, "unreadable"), (59, "missing")]
    ]
    assert_same_rows(
        audit_replicas(any_spark, folders, range_bytes=512).drop("record_id"),
        expected_rows,
    )


def test_audit_inspects_only_mismatched_range(spark, tmp_path):
    intact = records(2000)
    corrupted = [
        *intact[:1234],
        intact[1234].replace(DATE.encode(), b"1999-01-01T00:00:00Z"),
        *intact[1235:],
    ]
    trees = MerkleTrees.of(
        spark,
        write_replicas(tmp_path, "x.warc", one=intact, two=corrupted),
        range_bytes=4096,
    )
    assert 2 <= trees.suspect_leaves().count() <= 12
    assert_same_rows(
        trees.findings().select("replica", "problem"),
        [("one", "differs"), ("two", "differs")],
    )


def test_missing_record_affects_only_nearby_leaves(spark, tmp_path):
    intact = records(2000)
    trees = MerkleTrees.of(
        spark,
        write_replicas(tmp_path, "x.warc", one=intact, two=[*intact[:7], *intact[8:]]),
        4096,
    )
    assert trees.suspect_leaves().count() < 30
    assert table_to_rows(trees.findings().select("replica", "target_uri")) == [
        ("two", "http://a.example/7")
    ]


def test_job_matches_multiset_comparison_with_duplicate_records(spark, tmp_path):
    rng, expected_rows = random.Random(1), []
    for name in ("x.warc", "y.warc"):
        intact = rng.choices(records(40), k=300)
        replicas = {
            replica: [record for record in intact if rng.random() < 0.97]
            for replica in ("one", "two", "three")
        }
        folders = write_replicas(tmp_path, name, **replicas)
        max_counts = (
            Counter(replicas["one"])
            | Counter(replicas["two"])
            | Counter(replicas["three"])
        )
        for replica, replica_records in replicas.items():
            missing_spans = (
                next(warc.spans(io.BytesIO(record), False))
                for record in (max_counts - Counter(replica_records)).elements()
            )
            expected_rows += [
                (
                    folders[replica],
                    f"a b/{name}",
                    "missing",
                    span.headers["warc-record-id"],
                )
                for span in missing_spans
            ]
    findings_df = jobs.replica_audit(spark, list(folders.values()))
    assert len(expected_rows) > 20
    assert_same_rows(
        findings_df.select("replica", "file", "problem", "record_id"), expected_rows
    )


def test_root_mismatch_always_produces_finding(spark, tmp_path):
    intact = records(30)
    folders = write_replicas(
        tmp_path, "swapped.warc", one=intact, two=intact[::-1], three=intact
    )
    write_replicas(tmp_path, "empty.warc", one=[], two=[])
    expected_rows = [
        ("two", "a b/swapped.warc", "differs", "one"),
        ("three", "a b/empty.warc", "missing", "one"),
    ]
    assert_same_rows(
        audit_replicas(spark, folders).select(
            "replica", "file", "problem", "good_replica"
        ),
        expected_rows,
    )


def test_handles_shared_corruption_missing_file_and_empty_replica(spark, tmp_path):
    corrupted = [record.replace(b"200 OK", b"200 Ok") for record in records(1)]
    folders = write_replicas(tmp_path, "x.warc", one=corrupted, two=corrupted)
    write_replicas(tmp_path, "_y.warc", one=records(2))
    expected_rows = [
        ("one", "digest mismatch"),
        ("two", "digest mismatch"),
        ("two", "missing"),
        ("two", "missing"),
    ]
    assert_same_rows(
        audit_replicas(spark, folders).select("replica", "problem"), expected_rows
    )
    assert (
        table_to_rows(
            warc.write_warc(
                make_dataframe(spark, [], PAGE_SCHEMA), f"{tmp_path}/none", DATE
            )
        )
        == []
    )
    assert (
        table_to_rows(
            audit_replicas(
                spark, {"one": f"{tmp_path}/none", "two": f"{tmp_path}/none"}
            )
        )
        == []
    )


def test_detects_archive_changes_against_baseline(spark, tmp_path):
    *intact, new_record = records(41)
    archive_dirs = [write_replicas(tmp_path, "x.warc", one=intact)["one"]]
    baseline_dir = f"{tmp_path}/baseline"
    assert table_to_rows(jobs.archive_changes(spark, archive_dirs, baseline_dir)) == []
    modified = [*intact, new_record]
    modified[3], modified[20] = b"", intact[20].replace(b"200 OK", b"200 Ok")
    modified[30] = intact[30].replace(DATE.encode(), b"1999-01-01T00:00:00Z")
    write_replicas(tmp_path, "x.warc", one=modified)
    expected_rows = [
        (
            problem,
            None if problem == "missing" else sum(map(len, modified[:index])),
            f"http://a.example/{index}",
        )
        for index, problem in {
            3: "missing",
            20: "digest mismatch",
            30: "differs",
            40: "added",
        }.items()
    ]
    assert_same_rows(
        jobs.archive_changes(spark, archive_dirs, baseline_dir).select(
            "problem", "offset", "target_uri"
        ),
        expected_rows,
    )


def test_rejects_baseline_overwrite_and_corrupted_baseline(spark, tmp_path):
    archive_dir = write_replicas(tmp_path, "x.warc", one=records(5))["one"]
    baseline_dir = f"{tmp_path}/baseline"
    root_hash = write_baseline(spark, archive_dir, baseline_dir, range_bytes=512)
    metadata_path = f"{baseline_dir}/{BASELINE_FILE}"
    with pytest.raises(FileExistsError):
        write_baseline(spark, archive_dir, baseline_dir)
    storage.write_json(
        spark,
        metadata_path,
        storage.read_json(spark, metadata_path) | {"root": root_hash[::-1]},
    )
    with pytest.raises(ValueError, match="itself damaged"):
        audit_against_baseline(spark, archive_dir, baseline_dir)

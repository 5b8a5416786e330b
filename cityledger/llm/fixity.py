"""Audit the replicas of a WARC archive against each other using Merkle trees.

Each leaf is the hash of one record's stored bytes. Records that start in the same offset range of a file are hashed in
order into a node, and about ``FAN_OUT`` nodes into each parent, up to the file's root. File roots are grouped by the
prefix of their file name hash, and those groups are hashed into the replica's root.

Offsets are relative to the previous *anchor*, a record selected by the hash of its id, and node addresses include that
anchor. Nodes can therefore be matched across replicas by address, and a missing record only affects them up to the
next anchor.

If the roots match, the comparison stops. Otherwise it descends level by level into the mismatched branches only.

A tree can also be persisted as a baseline: a point-in-time snapshot that is compared in place of a replica.
"""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger import storage
from cityledger.functions.sql import aggregate, literals
from cityledger.llm.warc import IS_ARCHIVE, Span, spans
from cityledger.operators.lookup import Lookup
from cityledger.sources.binary_files import open_for_reading
from cityledger.sources.manifest import Manifest, map_rows
from cityledger.sources.schemas import empty_frame

RANGE_BYTES = 1 << 14
FAN_OUT = 256
BASELINE_FILE = "baseline.json"
# Levels above the leaves: two range levels, the file root, four- and two-digit file name hash prefixes, the replica root.
_LEAF, _FILE, _ROOT = 0, 3, 6

_NODE_TYPES = {
    "level": "int",
    "node": "string",
    "parent": "string",
    "digest": "binary",
    "offset": "long",
    "length": "long",
    "record_id": "string",
    "target_uri": "string",
    "damage": "string",
    "replica": "string",
    "file": "string",
}
_NODE_SCHEMA = ", ".join(map(" ".join, _NODE_TYPES.items()))
_RECORD_METADATA_COLUMNS = ["record_id", "target_uri"]
_NODES_PER_BATCH = 10_000


def _assign_span_ranges(
    file_spans: Iterable[Span], range_bytes: int
) -> Iterator[tuple[str, str, int, Span]]:
    """Yield the coarse range key, fine range key and anchor-relative offset along with each span."""
    coarse_key = ""
    anchor = ""
    anchor_offset = 0
    anchor_counts = Counter()
    for span in file_spans:
        id_hash = xxhash.xxh3_64_intdigest(
            span.headers.get("warc-record-id", "").encode() or span.digest
        )
        if id_hash % range_bytes < span.length:
            anchor_counts[id_hash] += 1
            anchor = f"{id_hash:x}.{anchor_counts[id_hash]}"
            anchor_offset = span.offset
            coarse_key = (
                anchor
                if id_hash % (range_bytes * FAN_OUT) < span.length
                else coarse_key
            )
        yield coarse_key, f"{anchor}+{(span.offset - anchor_offset) // range_bytes}", span.offset - anchor_offset, span


def _build_file_tree(
    file_spans: Iterable[Span], file_name: str, range_bytes: int
) -> Iterator[dict]:
    """Yield a file's Merkle tree nodes in post-order, holding only the current node of each level in memory."""
    file_node = hashlib.sha256(file_name.encode()).hexdigest()[:32]
    file_hash = hashlib.sha256()
    for coarse_key, coarse_group in groupby(
        _assign_span_ranges(file_spans, range_bytes), itemgetter(0)
    ):
        coarse_node = f"{file_node}/{coarse_key}"
        coarse_hash = hashlib.sha256()
        for fine_key, fine_group in groupby(coarse_group, itemgetter(1)):
            fine_node = f"{file_node}/{fine_key}"
            fine_hash = hashlib.sha256()
            for *_, offset, span in fine_group:
                fine_hash.update(struct.pack("<q", offset) + span.digest)
                metadata = {
                    "record_id": span.headers.get("warc-record-id"),
                    "target_uri": span.headers.get("warc-target-uri"),
                }
                yield {
                    "level": _LEAF,
                    "parent": fine_node,
                    **span._asdict(),
                    **metadata,
                }
            coarse_hash.update(fine_key.encode() + fine_hash.digest())
            yield {
                "level": 1,
                "node": fine_node,
                "parent": coarse_node,
                "digest": fine_hash.digest(),
            }
        file_hash.update(coarse_hash.digest())
        yield {
            "level": 2,
            "node": coarse_node,
            "parent": file_node,
            "digest": coarse_hash.digest(),
        }
    yield {
        "level": _FILE,
        "node": file_node,
        "parent": file_node[:4],
        "digest": file_hash.digest(),
    }


def _build_file_nodes(
    spark: SparkSession, replica: str, folder: str, range_bytes: int
) -> DataFrame:
    """Build the tree nodes of all WARC files under a folder, which may not exist. Each task streams one file at a time."""

    def hash_file(entry: dict) -> Iterator[dict]:
        with open_for_reading(entry["path"]) as file:
            nodes = _build_file_tree(
                spans(file, entry["name"].endswith(".gz")), entry["name"], range_bytes
            )
            while batch := list(islice(nodes, _NODES_PER_BATCH)):
                file_metadata = {"replica": replica, "file": entry["name"]}
                yield {
                    name: [node.get(name, file_metadata.get(name)) for node in batch]
                    for name in _NODE_TYPES
                }

    if not storage.exists(spark, folder):
        return empty_frame(spark, _NODE_SCHEMA)
    manifest = Manifest.of_tree(spark, folder)
    return map_rows(
        manifest.frame.filter(IS_ARCHIVE),
        hash_file,
        _NODE_SCHEMA,
        manifest.tasks_to_read,
    )


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    """Build the next level above the file roots. Each node has up to ``FAN_OUT`` children, or about 1/65,536 of all files."""
    children_sql = "sort_array(collect_list(concat(node, ':', hex(digest))))"
    parents = aggregate(
        nodes,
        ["replica", "parent AS node"],
        digest=f"unhex(sha2(array_join({children_sql}, ' '), 256))",
    )
    return parents.withColumn("parent", F.expr("left(node, length(node) - 2)"))


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized Merkle trees for a set of replicas, with one table per level from the leaves to the roots."""

    replicas: list[str]
    levels: list[DataFrame]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        folders: Mapping[str, str],
        range_bytes: int = RANGE_BYTES,
    ) -> MerkleTrees:
        """Build the trees in a single pass over each replica. ``folders`` maps replica names to their folders."""
        nodes = reduce(
            DataFrame.union,
            (
                _build_file_nodes(spark, *replica, range_bytes)
                for replica in folders.items()
            ),
        )
        return cls.above(
            list(folders), storage.ManagedTable(nodes, partition_by="level").frame
        )

    @classmethod
    def above(cls, replicas: list[str], file_nodes: DataFrame) -> MerkleTrees:
        """Build the remaining levels from the materialized per-file trees up to the replica roots."""
        levels = [file_nodes.filter(f"level = {level}") for level in range(_FILE + 1)]
        while len(levels) <= _ROOT:
            levels.append(storage.materialize(_build_parent_level(levels[-1])))
        return cls(replicas, levels)

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash as a hex string, or None if the replica has no files."""
        root_hashes = {
            row.replica: row.digest.hex() for row in self.levels[_ROOT].collect()
        }
        return {replica: root_hashes.get(replica) for replica in self.replicas}

    def suspect_leaves(self) -> DataFrame:
        """Return every replica's leaves for the ranges that differ between replicas."""
        nodes = self.levels[_ROOT]
        for children in reversed(self.levels[:_ROOT]):
            all_match_sql = (
                f"count(*) = {len(self.replicas)} AND min(digest) = max(digest)"
            )
            compared = aggregate(nodes, ["node AS parent"], agreed=all_match_sql)
            mismatched = Lookup(
                compared.filter("NOT agreed").select("parent"), branches="count(*)"
            )
            if not mismatched.figures["branches"]:
                return self.levels[_LEAF].limit(0)
            nodes = mismatched.join(children, ["parent"], "semi")
        return nodes

    def _judged(self, nodes: DataFrame, keys: list[str]) -> DataFrame:
        """Compare nodes across replicas by file and ``keys``, returning one row for each replica with a ``problem``."""
        grouped = aggregate(
            nodes,
            ["file", *keys],
            copies="sort_array(collect_list(struct(replica, offset, length, digest, damage)))",
            **{name: f"min({name})" for name in _RECORD_METADATA_COLUMNS},
        )
        votes_sql = "size(filter(sound, other -> other.digest = copy.digest))"
        with_majority = grouped.selectExpr(
            "*", "filter(copies, copy -> copy.damage IS NULL) AS sound"
        ).selectExpr(
            "*",
            f"get(filter(sound, copy -> 2 * {votes_sql} > size(sound)), 0) AS good",
            f"explode(array({literals(self.replicas)})) AS replica",
        )
        replica_copies = with_majority.selectExpr(
            "*", "get(filter(copies, copy -> copy.replica = replica), 0) AS own"
        )
        problem_sql = """CASE WHEN own IS NULL THEN 'missing' WHEN own.damage IS NOT NULL THEN own.damage
            WHEN own.digest IS DISTINCT FROM good.digest THEN 'differs' END"""
        return replica_copies.selectExpr(
            "replica",
            "file",
            f"{problem_sql} AS problem",
            "own.offset",
            "own.length",
            *_RECORD_METADATA_COLUMNS,
            "good.replica AS good_replica",
            "good.offset AS good_offset",
        ).filter("problem IS NOT NULL")

    def findings(self) -> DataFrame:
        """Return one row for each corrupt or mismatched byte range, and for each record missing from a replica.

        The columns are ``replica``, ``file``, ``problem``, ``offset``, ``length``, ``record_id``, ``target_uri``,
        and ``good_replica`` and ``good_offset``, which locate a valid copy if one is known. ``problem`` is one of:

        - ``unreadable``: bytes that cannot be parsed as a record. Records lost there are also reported as ``missing``.
        - ``digest mismatch``: a record that fails its own digest check, even if all replicas agree on it.
        - ``missing``: a record present in another replica's copy of this file. Its offset is null.
        - ``differs``: a valid record that does not match the majority of valid copies. In a tie, all are reported.

        Records with the same id in a file are matched in order of occurrence, so each missing duplicate is detected.
        A record that has only shifted, e.g. after a missing one, is not reported. A file whose roots differ always has
        a finding: if no single record is the cause, e.g. when two are swapped, the file itself is reported as
        ``differs`` or ``missing``.
        """
        record_key_sql = "coalesce(record_id, hex(digest))"
        occurrence_sql = f"row_number() OVER (PARTITION BY file, {record_key_sql}, replica ORDER BY offset) AS occurrence"
        records = self.suspect_leaves().filter("damage IS DISTINCT FROM 'unreadable'")
        mismatches = self._judged(
            records.selectExpr("*", f"{record_key_sql} AS record", occurrence_sql),
            ["record", "occurrence"],
        )
        mismatches = storage.materialize(mismatches)
        join_keys = ["replica", "file", "offset"]
        corrupt = (
            self.levels[_LEAF]
            .filter("damage IS NOT NULL")
            .join(mismatches, join_keys, "anti")
        )
        corrupt = corrupt.selectExpr(
            *join_keys, "damage AS problem", "length", *_RECORD_METADATA_COLUMNS
        )
        record_findings = mismatches.unionByName(corrupt, allowMissingColumns=True)
        return record_findings.unionByName(
            self._judged(self.levels[_FILE], []).join(record_findings, "file", "anti")
        )


def audit_replicas(
    spark: SparkSession, folders: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the integrity problems found in the given replicas; see ``MerkleTrees.findings``.

    Intact or empty archives return no rows. Records and files are streamed, so they can be any size.
    """
    return MerkleTrees.of(spark, folders, range_bytes).findings()


def write_baseline(
    spark: SparkSession, folder: str, baseline_dir: str, range_bytes: int = RANGE_BYTES
) -> str | None:
    """Write an archive's Merkle tree to ``baseline_dir`` and return its root hash, or None if it has no files.

    The baseline is committed only once fully written, so a failed run can be retried. A committed baseline is never
    overwritten.
    """
    if storage.exists(spark, f"{baseline_dir}/{BASELINE_FILE}"):
        raise FileExistsError(f"{baseline_dir} already holds a baseline")
    if not storage.exists(spark, folder):
        raise FileNotFoundError(folder)
    nodes = storage.ManagedTable(
        _build_file_nodes(spark, "then", folder, range_bytes),
        baseline_dir,
        partition_by="level",
    )
    root = MerkleTrees.above(["then"], nodes.frame).roots()["then"]
    metadata = {
        "root": root,
        "range_bytes": range_bytes,
        "nodes": nodes.path.rpartition("/")[2],
    }
    storage.publish_json(spark, f"{baseline_dir}/{BASELINE_FILE}", metadata)
    return root


def audit_against_baseline(
    spark: SparkSession, folder: str, baseline_dir: str
) -> DataFrame:
    """Return an archive's integrity problems and additions since ``write_baseline``. No second replica is needed.

    The columns are ``file``, ``problem``, ``offset``, ``record_id`` and ``target_uri``. ``problem`` takes the values in
    ``MerkleTrees.findings``, plus ``added`` for a record or empty file that is not in the baseline. An intact, unchanged
    archive returns no rows. Raises ``ValueError`` if the baseline's file hashes do not reproduce its recorded root.
    """
    metadata = storage.read_json(spark, f"{baseline_dir}/{BASELINE_FILE}")
    baseline_nodes = spark.read.schema(_NODE_SCHEMA).parquet(
        f"{baseline_dir}/{metadata['nodes']}"
    )
    current_nodes = storage.ManagedTable(
        _build_file_nodes(spark, "now", folder, metadata["range_bytes"]),
        partition_by="level",
    ).frame
    trees = MerkleTrees.above(
        ["then", "now"], baseline_nodes.unionByName(current_nodes)
    )
    if trees.roots()["then"] != metadata["root"]:
        raise ValueError(f"the baseline in {baseline_dir} is itself damaged")
    return (
        trees.findings()
        .filter("replica = 'now' OR problem = 'missing'")
        .selectExpr(
            "file",
            "if(replica = 'now', problem, 'added') AS problem",
            "if(replica = 'now', offset, good_offset) AS offset",
            *_RECORD_METADATA_COLUMNS,
        )
    )

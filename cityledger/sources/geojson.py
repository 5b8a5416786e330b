"""Read and write GeoJSON FeatureCollections.

Large collections are split across tasks (see ``ranges``), so no task holds all the features in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cityledger.functions.sql import with_column_no_inline, literal, quote
from cityledger.kernels.quoting import find_json_brackets
from cityledger.sources import ranges
from cityledger.sources.manifest import Manifest, map_rows
from cityledger.sources.ranges import PRECEDING_RANGES_WINDOW, Chunk
from cityledger.storage import materialize

_BACKSLASH = b"\\"
_FEATURES_KEY = re.compile(rb'[{,]\s*"features"\s*:\s*\[\Z')
_KEY_LOOKBACK_BYTES = 4096
# Nesting depths of a top-level member of the collection and of a feature.
_MEMBER_DEPTH, _FEATURE_DEPTH = 1, 2
_RANGE_SUMMARY_SCHEMA = "turns BOOLEAN, outcomes ARRAY<STRUCT<descent: BIGINT, shallowest: BIGINT, are_features: ARRAY<BOOLEAN>>>"


def _is_features_array_start(chunk: Chunk, offset: int) -> bool:
    text = (
        chunk.data[offset - _KEY_LOOKBACK_BYTES : offset + 1]
        if offset >= _KEY_LOOKBACK_BYTES
        else chunk.before + chunk.data[: offset + 1]
    )
    return bool(_FEATURES_KEY.search(text))


class _JsonScanState:
    """Track quote state, nesting depth and whether the scan is in the ``features`` array across JSON chunks."""

    def __init__(self, quoted: bool, depth: int = 0, in_features: bool = False):
        self.quoted = quoted
        self.depth = depth
        self._in_features = in_features

    def brackets(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan the next chunk and return its bracket offsets, a mask of opening brackets, and each bracket's depth."""
        offsets, deltas, self.quoted = find_json_brackets(chunk.data, self.quoted)
        depths = self.depth + np.cumsum(deltas) - (deltas > 0)
        self.depth += int(deltas.sum())
        return offsets, deltas > 0, depths

    def feature_edges(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        offsets, is_opening, depths = self.brackets(chunk)
        member_starts = offsets[is_opening & (depths == _MEMBER_DEPTH)]
        is_features_array = np.array(
            [
                self._in_features,
                *(_is_features_array_start(chunk, offset) for offset in member_starts),
            ]
        )
        self._in_features = is_features_array[-1]
        is_boundary = (depths == _FEATURE_DEPTH) & is_features_array[
            np.searchsorted(member_starts, offsets)
        ]
        return offsets[is_boundary & is_opening], offsets[is_boundary & ~is_opening] + 1


def _summarize_range(span: dict) -> Iterator[dict]:
    """Summarize how a range changes the scan state when it starts outside a string and when it starts inside one.

    The starting depth is not known yet. Top-level members can only be at the range's two shallowest depths, so the
    summary records for each whether the last opening bracket starts a ``features`` array.
    """
    scans = [(_JsonScanState(quoted), {}) for quoted in (False, True)]
    for chunk in (
        () if span["is_last"] else ranges.read_chunks_in_range(span, _BACKSLASH)
    ):
        for state, is_features_by_depth in scans:
            offsets, is_opening, depths = state.brackets(chunk)
            for depth in np.unique(depths[is_opening])[:2].tolist():
                is_features_by_depth[depth] = _is_features_array_start(
                    chunk, offsets[is_opening & (depths == depth)][-1]
                )
    outcomes = []
    for state, is_features_by_depth in scans:
        min_depth = min(is_features_by_depth, default=0)
        outcomes.append(
            (
                state.depth,
                min_depth,
                [
                    is_features_by_depth.get(min_depth),
                    is_features_by_depth.get(min_depth + 1),
                ],
            )
        )
    yield {
        name: [value]
        for name, value in (
            span | {"turns": scans[0][0].quoted, "outcomes": outcomes}
        ).items()
    }


def _ranges_with_scan_state(manifest: Manifest) -> DataFrame:
    """Return the files' byte ranges with their initial scan state: ``quoted``, ``depth`` and ``in_features``."""
    ranges_df = ranges.byte_ranges(manifest)
    if manifest.size <= manifest.task_bytes:
        return ranges_df.selectExpr(
            "*", "false AS quoted", "0L AS depth", "false AS in_features"
        )
    summary_df = map_rows(
        ranges_df,
        _summarize_range,
        f"{ranges.RANGE_SCHEMA}, {_RANGE_SUMMARY_SCHEMA}",
        manifest.tasks_to_read,
    )
    is_features_expr = (
        f"get(outcome.are_features, int({_MEMBER_DEPTH} - depth - outcome.shallowest))"
    )
    return materialize(
        summary_df.selectExpr(
            "*", f"count_if(turns) {PRECEDING_RANGES_WINDOW} % 2 = 1 AS quoted"
        )
        .selectExpr("* EXCEPT (outcomes)", "outcomes[int(quoted)] AS outcome")
        .selectExpr(
            "*", f"coalesce(sum(outcome.descent) {PRECEDING_RANGES_WINDOW}, 0) AS depth"
        )
        .selectExpr(
            "* EXCEPT (outcome)",
            f"coalesce(last({is_features_expr}, true) {PRECEDING_RANGES_WINDOW}, false) AS in_features",
        )
    )


def _read_range(span: dict) -> Iterator[dict]:
    state = _JsonScanState(span["quoted"], span["depth"], span["in_features"])
    yield from (
        {"text": features}
        for features in ranges.records(span, _BACKSLASH, state.feature_edges)
    )
    if span["is_last"] and (state.depth or state.quoted):
        raise ValueError(f"{span['path']} is cut off")


def read_features(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read a file or directory tree as one row per feature, with ``properties_schema`` (DDL) columns and ``geometry``.

    The geometry is kept as a GeoJSON string, because coordinate nesting depth varies by geometry type. Other members
    of the collection are ignored. A malformed feature or a truncated file fails the read.
    """
    manifest = Manifest.of_tree(spark, path)
    raw_df = map_rows(
        _ranges_with_scan_state(manifest),
        _read_range,
        "text BINARY",
        manifest.tasks_to_read,
    )
    schema = literal(f"properties STRUCT<{properties_schema}>, geometry STRING")
    parsed_df = with_column_no_inline(
        raw_df, "feature", f"from_json(string(text), {schema}, map('mode', 'FAILFAST'))"
    )
    return parsed_df.selectExpr("feature.properties.*", "feature.geometry")


def write_features(df: DataFrame, path: str, geometry_col: str = "geometry") -> None:
    """Overwrite a directory with one FeatureCollection per file, without a shuffle.

    ``geometry_col`` names a column of GeoJSON strings; all other columns become properties. Each file holds one Arrow
    batch (``spark.sql.execution.arrow.maxRecordsPerBatch``), which bounds memory use for both the writer and readers.
    """

    def to_feature_collections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = ",\n".join(batch.column(0).to_pylist())
            yield pa.record_batch(
                {
                    "value": [
                        '{"type":"FeatureCollection","features":[\n' + features + "\n]}"
                    ]
                }
            )

    property_cols = ", ".join(
        quote(name) for name in df.columns if name != geometry_col
    )
    properties_expr = (
        f"to_json(struct({property_cols}), map('ignoreNullFields', 'false'))"
    )
    features_df = df.selectExpr(
        f"""concat('{{"type":"Feature","properties":', {properties_expr}, """
        f"""',"geometry":', coalesce({quote(geometry_col)}, 'null'), '}}') AS feature"""
    )
    features_df.mapInArrow(to_feature_collections, "value STRING").write.option(
        "maxRecordsPerFile", 1
    ).mode("overwrite").text(path)

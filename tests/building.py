"""Build small tables, geometries and images for tests."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cityledger.sources.schemas import SCHEMAS

Ring = Sequence[tuple[float, float]]

_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)


def _arrow_schema(ddl: str) -> pa.Schema:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE t ({ddl.replace('ARRAY<STRUCT<k: STRING, v: STRING>>', 'STRUCT(k TEXT, v TEXT)[]')})"
        )
        return pa.table(connection.sql("FROM t")).schema


def frame(
    spark: SparkSession, rows: Sequence[tuple], ddl: str, partitions: int = 3
) -> DataFrame:
    schema = _arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def write_rows(path: Path, dataset: str, rows: Sequence[dict]) -> None:
    """Write rows to a Parquet file using the dataset's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), _arrow_schema(SCHEMAS[dataset])), path
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every dataset to ``data_dir`` and return its path. Omitted datasets are written as empty tables."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def numbered_lines(file_name: str, texts: Sequence[str], start: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start)
    ]


def box(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def path_text(path: Ring) -> str:
    return "(" + ", ".join(f"{x} {y}" for x, y in path) + ")"


def polygon_wkt(*rings: Ring) -> str:
    return f"POLYGON ({', '.join(map(path_text, rings))})"


def multipolygon_wkt(*polygons: Sequence[Ring]) -> str:
    return f"MULTIPOLYGON ({', '.join(polygon_wkt(*rings).removeprefix('POLYGON ') for rings in polygons)})"


def _paeth_predictor(left: int, above: int, upper_left: int) -> int:
    return min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )


def _apply_png_filters(scanlines: list[bytes], bytes_per_pixel: int) -> bytes:
    """Filter the scanlines, cycling through the five PNG filter types."""
    stream = bytearray()
    previous = bytes(len(scanlines[0]))
    for row_index, scanline in enumerate(scanlines):
        stream.append(row_index % 5)
        for offset, value in enumerate(scanline):
            left, upper_left = (
                (scanline[offset - bytes_per_pixel], previous[offset - bytes_per_pixel])
                if offset >= bytes_per_pixel
                else (0, 0)
            )
            above = previous[offset]
            stream.append(
                (
                    value
                    - (
                        0,
                        left,
                        above,
                        (left + above) // 2,
                        _paeth_predictor(left, above, upper_left),
                    )[row_index % 5]
                )
                % 256
            )
        previous = scanline
    return bytes(stream)


def png_bytes(
    samples: np.ndarray,
    colour_type: int = 2,
    bit_depth: int = 8,
    palette: np.ndarray | None = None,
    interlaced: bool = False,
) -> bytes:
    """Encode an array of shape (height, width, channels) as a PNG file."""

    def build_chunk(chunk_type: bytes, body: bytes) -> bytes:
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )

    def pack_scanline(scanline: np.ndarray) -> bytes:
        return np.packbits(
            [int(bit) for value in scanline.ravel() for bit in f"{value:0{bit_depth}b}"]
        ).tobytes()

    height, width, channels = samples.shape
    passes = (
        [samples[r::dr, c::dc] for r, c, dr, dc in _ADAM7_PASSES]
        if interlaced
        else [samples]
    )
    data = zlib.compress(
        b"".join(
            _apply_png_filters(
                list(map(pack_scanline, p)), max(channels * bit_depth // 8, 1)
            )
            for p in passes
            if p.size
        )
    )
    chunks = [
        build_chunk(
            b"IHDR",
            struct.pack(
                ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
            ),
        )
    ]
    if palette is not None:
        chunks.append(build_chunk(b"PLTE", palette.astype(np.uint8).tobytes()))
    chunks += [
        build_chunk(b"IDAT", data[:7]),
        build_chunk(b"IDAT", data[7:]),
        build_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)

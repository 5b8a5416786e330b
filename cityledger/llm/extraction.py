"""Extract the main text of web pages by comparing each page with its nearest neighbours on the same site.

Pages on the same host with similar paths share a template. Each page is aligned pairwise with its nearest neighbours
using the longest common subsequence of their lines, and lines shared by most neighbours are removed as boilerplate.
Anything that the page's own markup places outside the main content is also removed (see ``page_layout``).

Pages are parsed once. Only line hashes are sorted and compared, in fixed-size blocks, so large hosts cause no skew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.llm.alignment import find_lcs_indices
from cityledger.llm.frames import column, text_bytes, unpack_rows
from cityledger.llm.page_layout import BlockRole, extract_blocks
from cityledger.llm.tiles import map_tiles
from cityledger.operators.lookup import Lookup
from cityledger.operators.ordering import with_row_number
from cityledger.storage import ManagedTable

PAGES_PER_BLOCK = 1024
NEIGHBOURS = 6
# A line this long on two pages may just be duplicate content. It must appear on a third to count as boilerplate.
PARAGRAPH_LENGTH = 100

_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("length", "<u4"), ("role", "u1")])
_PARSED_PAGE_TYPE = pa.struct(
    [
        ("blocks", pa.list_(pa.string())),
        ("named", pa.list_(pa.int32())),
        ("outline", pa.binary()),
    ]
)
_COMPARISON_TYPE = pa.struct(
    [("key", pa.int64()), ("template", pa.list_(pa.int32())), ("shared", pa.int32())]
)
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def _parse_page(html: bytes) -> dict:
    """Return the candidate content blocks, the indices of those with boilerplate names, and an outline of all blocks."""
    blocks = list(extract_blocks(html.decode(errors="replace")))
    outline = [
        (xxhash.xxh3_64_intdigest(block.key), len(block.key), block.role)
        for block in blocks
    ]
    candidates = [block for block in blocks if block.role is not BlockRole.OUTSIDE]
    return {
        "blocks": ["\n".join(block.lines) for block in candidates],
        "named": [
            i for i, block in enumerate(candidates) if block.role is BlockRole.NAMED
        ],
        "outline": np.array(outline, _OUTLINE_DTYPE).tobytes(),
    }


class _Page(NamedTuple):
    host: str
    path: str
    outline: np.ndarray
    hashes: list[int]


def _is_template(
    page: _Page, neighbours: list[_Page], depths: np.ndarray
) -> np.ndarray:
    """Return a mask of the page's template blocks. ``depths`` holds the directory depth shared with each neighbour.

    A neighbour that contains at least half of the page's text, weighted towards long lines, is a near-duplicate.
    Near-duplicates vote only on links and blocks with boilerplate names, for which a match in any neighbour is enough.
    """
    roles = page.outline["role"]
    lengths = page.outline["length"]
    matches = np.zeros((len(neighbours), len(roles)), bool)
    for match_mask, neighbour in zip(matches, neighbours):
        match_mask[find_lcs_indices(page.hashes, neighbour.hashes)] = True
    weights = (roles >= BlockRole.FREE) * lengths.astype(float) ** 2
    has_distinct_content = 2 * (matches @ weights) < weights.sum()
    voters = matches[has_distinct_content]
    depths = depths[has_distinct_content]
    closest_voters = voters[depths == depths.max(initial=0)]
    votes = voters.sum(axis=0)
    majority = (2 * votes > len(voters)) | (
        2 * closest_voters.sum(axis=0) > len(closest_voters)
    )
    consensus = np.where(roles == BlockRole.ARTICLE, votes == len(voters), majority) & (
        votes > (lengths >= PARAGRAPH_LENGTH)
    )
    return np.where(
        (roles == BlockRole.NAMED) | (roles == BlockRole.LINK),
        matches.any(axis=0),
        consensus,
    )


def _compare_neighbours(
    batch: pa.RecordBatch, tiles: list[slice], count: int
) -> Iterator[pa.RecordBatch]:
    outlines = [
        np.frombuffer(outline, _OUTLINE_DTYPE)
        for outline in batch["outline"].to_pylist()
    ]
    hashes = (outline["hash"].tolist() for outline in outlines)
    pages = list(
        map(
            _Page,
            batch["host"].to_pylist(),
            batch["path"].to_pylist(),
            outlines,
            hashes,
        )
    )
    keys = batch["key"].to_pylist()
    is_owned = batch["is_own"].to_pylist()
    results = []
    for tile, row in (
        (tile, row)
        for tile in tiles
        for row in range(tile.start, tile.stop)
        if is_owned[row]
    ):
        page, window = pages[row], range(
            max(row - count, tile.start), min(row + count + 1, tile.stop)
        )
        candidates = (i for i in window if i != row and pages[i].host == page.host)
        common_prefixes = {
            i: os.path.commonprefix([page.path, pages[i].path]) for i in candidates
        }
        if nearest := sorted(
            common_prefixes, key=lambda i: (-len(common_prefixes[i]), abs(i - row))
        )[:count]:
            depths = np.array([common_prefixes[i].count("/") for i in nearest])
            is_template = _is_template(page, [pages[i] for i in nearest], depths)
            template_indices = np.flatnonzero(
                is_template[page.outline["role"] != BlockRole.OUTSIDE]
            )
            results.append((keys[row], template_indices.tolist(), is_template.sum()))
    yield pa.RecordBatch.from_struct_array(pa.array(results, _COMPARISON_TYPE))


def _detect_templates(
    parsed: DataFrame, neighbours: int, pages_per_block: int
) -> DataFrame:
    """Return the ``template`` indices of each page with neighbours. Tiles overlap to include their pages' neighbours."""
    with_url_parts = parsed.selectExpr(
        "key",
        "outline",
        f"lower(regexp_extract(url, r'{_URL_PATTERN}', 1)) AS host",
        f"regexp_extract(url, r'{_URL_PATTERN}', 2) AS path",
    )
    numbered, _ = with_row_number(
        with_url_parts.filter("host != '' AND length(outline) > 0"),
        "number",
        ["host", "path", "xxhash64(outline)", "key"],
    )
    first_tile_sql, last_tile_sql = (
        f"(number {sign} {neighbours}) div {pages_per_block}" for sign in "-+"
    )
    tile_rows = numbered.selectExpr(
        "*", f"explode(sequence({first_tile_sql}, {last_tile_sql})) AS tile"
    )
    tile_rows = tile_rows.withColumn(
        "is_own", F.expr(f"tile = number div {pages_per_block}")
    )
    compare = partial(_compare_neighbours, count=neighbours)
    return map_tiles(
        tile_rows, compare, "key long, template array<int>, shared int", "number"
    )


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    neighbours: int = NEIGHBOURS,
    pages_per_block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Replace the HTML column with the extracted ``text`` and ``n_template_lines``, the number of template lines removed.

    The text has one line per block, in document order. A page's ``neighbours`` are the pages on its host with the
    longest common path and query prefix. A line is removed if it appears in most neighbours, or in most of those in the
    closest directory; a paragraph marked up as part of an article must appear in all of them. Lines within one named
    element, such as an advert, count as a single line. Pages with no valid URL or no other page on their host are
    filtered using only their tags and explicit boilerplate names such as ``comments``.

    Null HTML produces empty text, malformed markup never raises, and pages are never truncated. Duplicate rows are
    preserved, and empty input returns no rows. Output columns overwrite existing columns of the same name.
    """

    @F.arrow_udf("blocks array<string>, named array<int>, outline binary")
    def parse(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_page(html.as_py()) for html in htmls], _PARSED_PAGE_TYPE
        )

    passthrough_columns = [
        column(name) for name in pages.columns if name != html_column
    ]
    rows = pages.select(
        F.struct(*passthrough_columns).alias("row"),
        column(url_column).alias("url"),
        parse(text_bytes(html_column)).alias("page"),
    )
    parsed = ManagedTable(
        rows.selectExpr("row", "url", "page.*", "monotonically_increasing_id() AS key")
    ).frame
    templates = Lookup(_detect_templates(parsed, neighbours, pages_per_block))
    with_templates = templates.attach(
        parsed.select("key", "row", "blocks", "named"), ["key"], "left"
    )
    removed_indices_sql = "coalesce(template, named)"
    content_sql = f"transform(array_except(sequence(0, size(blocks) - 1), {removed_indices_sql}), place -> blocks[place])"
    return unpack_rows(
        with_templates,
        text=F.expr(
            f"array_join(if(size({removed_indices_sql}) = 0, blocks, {content_sql}), '\\n')"
        ),
        n_template_lines=F.expr("coalesce(shared, 0)"),
    )

"""Synthetic city datasets for the tests, deliberately full of malformed and edge-case rows.

Coordinates are multiples of 1/512 degree, which doubles represent exactly, so many points lie on edges and vertices.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import numpy as np

from tests.building import (
    Ring,
    box,
    multipolygon_wkt,
    numbered_lines,
    path_text,
    png_bytes,
    polygon_wkt,
    write_tables,
)

GRID_STEP = 1 / 512

BAD_DATES = [
    None,
    "",
    "02/30/2023",
    "1/2/2023",
    "2023-04-05",
    "13/01/2023",
    "01/01/0000",
    "03/04/1025",
    "03/04/1014",
    "01/02/2023 ",
    "٠١/٠٢/٢٠٢٣",
    "01/02/2023\n",
]
EDGE_CASE_TIMES = [
    "03/10/2024 02:30:00 AM",
    "11/3/2024 1:30:00 AM",
    "1/1/2024 12:00:00 AM",
    "1/1/2024 12:59:59 PM",
    "1/1/2024",
    "1/1/2024 13:00:00 PM",
    "1/1/2024 0:10:00 AM",
    "1/1/2024 1:10:00 am",
    "2/29/2023 1:00:00 PM",
]
OFFENCES = [
    "ROBBERY",
    "robbery",
    "Robbery",
    "BURGLAR'S TOOLS",
    "MURDER & NON-NEGL. MANSLAUGHTER",
    "ARSON",
    "(null)",
    "",
    None,
    "violent crimes",
    "a`b",
    "${java.version}",
    "{x}",
    "back\\slash",
    "É",
    "\U0001d400",
    "Ａ",
    "top 01",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\xa0 \u3000",
    'say "so", twice',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends",
    " padded ",
    "back\\slash\\",
    "#note",
    "NaN",
    "null",
    '\\"',
    '""',
    "naïve \U0001f6a8",
]
EDGE_CASE_AMOUNTS = [
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    " 12.5 ",
    "+.5",
    "5.",
    "1e3",
    "-0.00",
    "0",
    "-250.00",
    "999.99",
    "1000",
    "10000",
    "10000.01",
    "1 200",
    "٣",
]
INVALID_WKT = [
    None,
    "",
    "n/a",
    "POLYGON EMPTY",
    "MULTI-FAMILY",
    "POINT (1 nan)",
    "POINT (1 2 3)",
    "POINT (1 2) x",
    "POLYGON ((0 0, 1 0, 1 1",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    " POINT (-74.2 40.55)",
    "point (-74.2 40.55)",
]


def grid_to_lon_lat(u: float, v: float) -> tuple[float, float]:
    return -74.25 + u * GRID_STEP, 40.5 + v * GRID_STEP


def placed(ring: Ring) -> Ring:
    return [grid_to_lon_lat(u, v) for u, v in ring]


# Adjacent districts, a hole containing another district, disjoint parts, an overlapping diamond and overlapping parts.
DISTRICTS = {
    101: [[box(0, 0, 40, 40)]],
    102: [[box(40, 0, 80, 40), box(50, 10, 70, 30)]],
    103: [[box(55, 15, 65, 25)]],
    104: [[box(0, 40, 40, 80)], [box(90, 70, 100, 80)]],
    105: [[[(40, 20), (60, 40), (40, 60), (20, 40), (40, 20)]]],
    106: [[box(60, 50, 80, 70)], [box(70, 60, 85, 75)]],
}


def objectid(district: int) -> int:
    """Return an object ID that sorts the districts in a different order from their codes."""
    return district * 7 % 11


def _random_point(rng: random.Random) -> dict:
    x, y = (
        grid_to_lon_lat(5 * rng.randint(-1, 21), 5 * rng.randint(-1, 17))
        if rng.random() < 0.67
        else grid_to_lon_lat(10, 10)
    )
    if rng.random() < 0.08:
        x, y = rng.choice(
            [
                (None, y),
                (x, None),
                (math.nan, y),
                (x, math.inf),
                (0.0, 0.0),
                (-0.0, 0.0),
                (y, x),
                (1e300, y),
            ]
        )
    return {"longitude": x, "latitude": y}


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BAD_DATES)
    return f"{rng.randint(1, 7):02d}/{rng.randint(1, 3):02d}/{rng.choice([2022, 2023, 2024])}"


def _random_wkt(rng: random.Random) -> str | None:
    u = 5 * rng.randint(-1, 20)
    v = 5 * rng.randint(-1, 16)
    size = rng.choice([1, 5, 10, 30])
    square = placed(box(u, v, u + size, v + size))
    hole = placed(box(u + size / 4, v + size / 4, u + size * 0.75, v + size * 0.75))
    return rng.choice(
        [
            polygon_wkt(square),
            polygon_wkt(square),
            polygon_wkt(square, hole),
            multipolygon_wkt([square], [placed(box(u + 40, v, u + 41, v + 1))]),
            f"LINESTRING {path_text([square[0], square[2]])}",
            f"MULTILINESTRING ({path_text(square[:2])}, {path_text(hole[1:4])})",
            f"POINT {path_text(square[:1])}",
            f"MULTIPOINT {path_text(square[:3])}",
            rng.choice(INVALID_WKT),
        ]
    )


def _tags(rng: random.Random) -> list[dict] | None:
    keys = [
        "building",
        "building",
        "height",
        "addr:street",
        "addr_street",
        "building:levels",
        "ref",
        "REF",
        "Height",
        None,
    ]
    return [
        {"k": rng.choice(keys), "v": rng.choice(["yes", "no", "", None, "12 m"])}
        for _ in range(rng.randint(0, 7))
    ] or None


def _random_transfer_line(rng: random.Random) -> str:
    def random_account() -> list[str]:
        return (
            ["01", "HUB"]
            if rng.random() < 0.2
            else [rng.choice(["01", "1", "1", ""]), f"A{rng.randint(0, 14)}"]
        )

    timestamp = f"2024/03/{rng.choice(['06', '07', '10']) } {rng.choice([0, 1, 2, 23]):02d}:{rng.choice([0, 1, 30, 59]):02d}"
    if rng.random() < 0.08:
        timestamp = rng.choice(
            [
                "2024/02/30 10:00",
                "2024/03/01 24:00",
                "2024/03/01 10:00:05",
                "0000/01/01 00:00",
            ]
        )
    amounts = [
        (
            rng.choice(EDGE_CASE_AMOUNTS)
            if rng.random() < 0.5
            else str(rng.randint(1, 30) * 500)
        )
        for _ in range(2)
    ]
    currencies = [rng.choice(["Euro", "Euro", "euro", "Yen", ""]) for _ in range(2)]
    fields = [
        timestamp,
        *random_account(),
        *random_account(),
        amounts[0],
        currencies[0],
        amounts[1],
        currencies[1],
        "Wire",
        rng.choice("0001"),
        "extra",
    ]
    return ",".join(fields[: rng.choice([11] * 12 + [1, 3, 6, 12])])


def _random_pattern_lines(rng: random.Random, num_lines: int) -> list[str]:
    begin = "BEGIN LAUNDERING ATTEMPT"
    end = "END LAUNDERING ATTEMPT"
    special_lines = [
        f"{begin} - CYCLE",
        f"{begin} - FAN-IN: up to 3 - seen",
        f"\u2003{begin} -  STACK \t",
        f"{begin} - ",
        begin,
        f"{begin} -CHAIN",
        f"a - b {begin}",
        begin.lower(),
        f"{end} - CYCLE",
        f" {end}",
        "",
        " \xa0 ",
        "# note",
        f"2024/03/06 00:00,1,A1,1,A2,5,Euro,5,Euro,{end},1",
        " 2024/03/06 00:00,1,A1,1,A2,5,Euro,5,Euro,Wire,1 ",
        f"\ufeff{begin} - HIDDEN",
    ]
    return [
        _random_transfer_line(rng) if rng.random() < 0.75 else rng.choice(special_lines)
        for _ in range(num_lines)
    ]


def expected_images() -> dict[str, np.ndarray]:
    """Return the RGB pixels of the valid image files, keyed by path."""
    rng = np.random.default_rng(1)
    sizes = {
        "a/canopy.png": (23, 31),
        "b/canopy.png": (40, 9),
        "a/income.png": (23, 31),
        "_x/carte été.v2.png": (1, 1),
    }
    return {path: rng.integers(0, 256, (*size, 3)) for path, size in sizes.items()}


def _image_file_rows() -> list[dict]:
    files = {path: png_bytes(pixels) for path, pixels in expected_images().items()}
    valid_png = files["a/income.png"]
    files |= {
        "c/canopy.png": valid_png[:-40],
        "c/income.PNG": valid_png,
        "c/transit.png": b"not a picture",
        "c/legend.txt": b"low",
    }
    return [{"file_path": path, "file_bytes": data} for path, data in files.items()]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    pick = rng.choice
    ages = ["<18", "18-24", "25-44", "65+", "-5", None]
    sexes = ["M", "F", "U", "m", None]
    complaints = [
        {
            "cmplnt_num": rng.randint(1, 300),
            "cmplnt_fr_dt": _random_date(rng),
            "rpt_dt": _random_date(rng),
            "ofns_desc": pick(OFFENCES),
            "law_cat_cd": pick(["F", "f", "M", None]),
            "prem_typ_desc": pick(EDGE_CASE_TEXTS),
            "ky_cd": pick([0, 105, None]),
            "vic_race": pick(["WHITE", "WHITE HISPANIC", "white", None]),
            "susp_sex": pick(sexes),
            "susp_age_group": pick(ages),
            **_random_point(rng),
        }
        for _ in range(500)
    ]
    arrests = [
        {
            "arrest_key": key,
            "arrest_date": _random_date(rng),
            "ofns_desc": pick(OFFENCES[:9]),
            "pd_desc": pick(EDGE_CASE_TEXTS),
            "ky_cd": pick([0, 105, None]),
            "age_group": pick(ages),
            "perp_sex": pick(sexes),
            "perp_race": pick(["BLACK", None]),
            "lon_lat": pick(
                [
                    f"POINT ({rng.random() - 74} {rng.random() * 1e-5})",
                    "POINT(1 2)",
                    pick(INVALID_WKT),
                ]
            ),
            **_random_point(rng),
        }
        for key in range(200)
    ]
    crime_versions = {
        (
            pick([1, 1, 2, 3, 4_000_000]) * rng.randint(1, 40),
            pick([*EDGE_CASE_TIMES, *BAD_DATES[:4]]),
        ): None
        for _ in range(250)
    }
    crimes = [
        {
            "id": key,
            "updated_on": updated_on,
            "date_text": pick([*EDGE_CASE_TIMES, _random_date(rng)]),
            "description": pick(EDGE_CASE_TEXTS),
            "iucr": pick(
                [
                    None,
                    " ",
                    "0000",
                    " 0000",
                    "051A",
                    "051a",
                    "1Z",
                    " 0110",
                    "-7V",
                    "+",
                    "7VVVVVVVVVVVV",
                    "8000000000000",
                ]
            ),
            "primary_type": pick(["THEFT", "theft", "ARSON", f"RARE {key}", None]),
            "arrest": pick([True, False, None]),
            "domestic": pick([True, False, None]),
            "district": pick([1, 2, 101, None]),
            "crime_year": pick([2023, 2024, None]),
            **_random_point(rng),
        }
        for key, updated_on in crime_versions
    ]
    nyc_districts = [
        {
            "boro_cd": code,
            "objectid": objectid(code),
            "geom_json": json.dumps(
                {
                    "type": "MultiPolygon" if len(polygons) > 1 else "Polygon",
                    "coordinates": (
                        [list(map(placed, rings)) for rings in polygons]
                        if len(polygons) > 1
                        else list(map(placed, polygons[0]))
                    ),
                }
            ),
        }
        for code, polygons in DISTRICTS.items()
    ]
    nyc_districts += [
        {
            "boro_cd": 107,
            "objectid": 20,
            "geom_json": '{"type":"Polygon","coordinates":[[[0,0],[1,',
        },
        {
            "boro_cd": 108,
            "objectid": 21,
            "geom_json": '{"type":"Point","coordinates":[-74.2,40.55]}',
        },
    ]
    chicago_districts = [
        {
            "dist_num": dist_num,
            "dist_label": label,
            "the_geom": multipolygon_wkt(
                *(list(map(placed, p)) for p in DISTRICTS[code])
            ),
        }
        for dist_num, label, code in [
            (1, "1ST", 101),
            (1, "1ST", 101),
            (1, None, 105),
            (2, "2ND", 102),
            (0, "NONE", 104),
        ]
    ]
    measurements = [None, math.nan, 0.0, -3.0, 10.0, 12.5, 40.0, 9999.0]
    return write_tables(
        data_dir,
        complaints=complaints + complaints[:40],
        arrests=arrests + arrests[:30] + [arrests[0]] * 60,
        chicago_crimes=crimes + crimes[:20],
        nyc_districts=nyc_districts,
        chicago_districts=[
            *chicago_districts,
            {"dist_num": 9, "the_geom": "POLYGON (("},
        ],
        cameras=[
            {"camera_id": rng.randint(1, 30), **_random_point(rng)} for _ in range(40)
        ],
        landmarks=[
            {
                "landmark_id": key,
                "the_geom": _random_wkt(rng),
                "style_prim": pick(OFFENCES[:12]),
            }
            for key in range(80)
        ],
        footprints=[
            {
                "footprint_id": key,
                "the_geom": _random_wkt(rng),
                "construction_year": pick([0, 1931, 1990, None]),
                "height_roof": pick(measurements),
                "ground_elevation": pick(measurements),
            }
            for key in range(80)
        ],
        map_features=[
            {
                "feature_id": key // 2,
                "element_type": ["way", "relation"][key % 2],
                "geom_wkt": _random_wkt(rng),
                "tag_list": _tags(rng),
            }
            for key in range(160)
        ],
        district_pixels=[
            {
                "district": pick([101, 102, 105, 106]),
                "r": pick([0, 49, 50, 200, None]),
                "g": pick([50, 51]),
                "b": pick([49, 50, 255]),
            }
            for _ in range(90)
        ]
        + [{"district": 103, "r": 50, "g": 50}, {"district": 999}],
        map_images=_image_file_rows(),
        pattern_lines=[
            *numbered_lines("long.txt", _random_pattern_lines(rng, 400)),
            *numbered_lines(
                "_é/short one.txt", _random_pattern_lines(rng, 60), start=1000
            ),
            *numbered_lines("bare.txt", [_random_transfer_line(rng)]),
        ],
    )

"""Edge-case rows for the input tables. All rows, including the corrupted ones, are synthetic."""

from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from landloom.schema import MEASURE_COLUMNS, TABLE_SCHEMAS

SQUARE = "(-3 41, -2.5 41, -2.5 41.5, -3 41.5, -3 41)"
HOLE = "(-2.875 41.125, -2.75 41.125, -2.75 41.25, -2.875 41.25, -2.875 41.125)"
OVERLAPPING_HOLE = "(-2.8125 41.1875, -2.625 41.1875, -2.625 41.375, -2.8125 41.1875)"
PROJECTED_RING = "(440000 4470000, 441000 4470000, 441000 4471000, 440000 4470000)"

POSITIONS = [
    (-3.0, 41.0),
    (-2.75, 41.0),
    (-2.5, 41.25),
    (-2.9375, 41.125),
    (-2.875, 41.1875),
    (-2.85, 41.15),
    (-2.76, 41.2),
    (-2.6, 41.45),
    (-2.6, 41.25),
    (inf, 40.4),
    (-3.7, nan),
    (None, 40.4),
    (-3.0, 41.75),
    *[(-3.7, 40.42)] * 30,
]
IDS = [
    "",
    " padded ",
    "a|b",
    'say "no"',
    "two\nlines",
    "cr\r\nlf",
    "ID",
    "～",
    "\U0001f600",
]


def line(
    plot_id="odd", x="2200000000", y="165000000", measure="1.5", tail="3|OTHER"
) -> str:
    """Build a pipe-delimited input line with the same value in every measure column."""
    return "|".join([plot_id, x, y, *[measure] * len(MEASURE_COLUMNS), tail])


def _plots() -> list[dict]:
    coordinate_cases = [
        {
            "id": f"odd-{n}",
            "lon": lon,
            "lat": lat,
            "geom_r1": n / 50,
            "contructionyear": 1990.0,
        }
        for n, (lon, lat) in enumerate(POSITIONS)
    ]
    id_cases = [
        {"id": plot_id, "cadastralqualityid": "Ausente", "area": -inf}
        for plot_id in IDS
    ]
    classes = ["residential", "～", "\U0001f600", "\U0001f600"]
    return [
        plot | {"clase": classes[n] if n < len(classes) else "OTHER"}
        for n, plot in enumerate(coordinate_cases + id_cases)
    ]


def _make_plot_lines() -> list[dict]:
    texts = [
        *[
            line(measure=text)
            for text in ("1e999", "-1e999", "1d", "0x1p3", "NaN", "1,5", ".")
        ],
        *[line(measure=text) for text in (" NA\t", "", "+.5E+1 ", "7.", "1e-999", "١")],
        *[line(x=text) for text in ("1" * 19, "1.0", "NA", " +2200000001 ", "\x0b22")],
        *[line(plot_id=text) for text in (" ID ", "NA", "id", " odd")],
        *[
            line(tail=text)
            for text in ("3|NA", "3", "3|OTHER|", "|OTHER\r\n", "a\nb| other")
        ],
        " \r\n",
        None,
    ]
    metadata = {
        "file_kind": "train",
        "exported_at": datetime(2021, 3, 9, 23, 59, 59, tzinfo=UTC),
    }
    return [
        metadata | {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name in ("～", "\U0001f600", "～")
        for line_no, text in enumerate(texts)
    ]


def _make_features(geometries: list[str | None], **attributes) -> list[dict]:
    return [attributes | {"wkt": wkt} for wkt in geometries]


def _make_census_row(row_no: int, postal_code: int | None, raw_value: str) -> dict:
    metrics = {
        "poblacion_cp": raw_value,
        "renta_media_por_hogar": raw_value,
        "p_viudos": inf,
    }
    return {"row_no": row_no, "codigo_postal": postal_code} | metrics


def _make_triple(obj: str, is_literal: bool = True) -> dict:
    return {
        "subj": "odd",
        "pred": "at",
        "obj": obj,
        "is_literal": is_literal,
        "feed": "urban",
    }


EDGE_CASE_ROWS = {
    "plots": _plots(),
    "new_plots": [plot | {"cadastralqualityid": "unseen"} for plot in _plots()],
    "plot_lines": _make_plot_lines(),
    "census": [
        _make_census_row(-2, 99001, " 1,200\t"),
        _make_census_row(-1, 99001, "5"),
        _make_census_row(-3, 99002, "1e999"),
        _make_census_row(-4, None, "5"),
    ],
    "bus_triples": [
        *map(
            _make_triple,
            ["\t41.1\r\n-2.9 ", "4.11e1 -.29E1", "1e999 3", "41 -3 0", "41,1 -2,9"],
        ),
        _make_triple("41.2 -2.8", is_literal=False),
    ],
    "postal_areas": [
        *_make_features(
            [f"POLYGON ({SQUARE}, {HOLE}, {OVERLAPPING_HOLE})"] * 2, geocodigo=99001
        ),
        *_make_features([f"multipolygon\n( ({HOLE}) ,\t({HOLE}) )"], geocodigo=99003),
        *_make_features(
            ["POLYGON((-3 41, -2.5 41.5, -2.5 41, -3 41.25, -3 41))"], geocodigo=99002
        ),
        *_make_features([f"POLYGON ({SQUARE})"], geocodigo=0),
        *_make_features(
            [f"POLYGON ({SQUARE}) x", "POLYGON ((0 0, 1e999 0, 1 1, 0 0))"], geocodigo=7
        ),
    ],
    "zones": [
        *_make_features(
            [f"POLYGON ({PROJECTED_RING})"], layer="metropolitan", zone_label=None
        ),
        *_make_features(
            [f"POLYGON ({PROJECTED_RING})"], layer="Air", zone_label="other case"
        ),
        *_make_features(
            [
                f"MULTIPOLYGON (({PROJECTED_RING}, {PROJECTED_RING}))",
                f"POLYGON ({PROJECTED_RING})",
            ],
            layer="noise",
        ),
    ],
    "pois": [
        *_make_features(
            ["point(4.4e5 +4470000.)", f"Polygon({PROJECTED_RING})"],
            layer="Café/bar's `50%`",
        ),
        *_make_features(
            ["POINT (200000 3000000)", "POINT (800000 6000000)"],
            layer="cafe_bar_s__50__",
        ),
        *_make_features(["POINT (441000 4474000)"], layer="rail_stations"),
        *_make_features(["POINT (441000 4474000)"] * 2, layer="metro_entrances"),
        *_make_features(["POINT (442000 4474000)"], layer=""),
        *_make_features(
            [
                "POINT Z (440000 4470000 1)",
                "POINT (440000 4470000, 440001 4470000)",
                "POINT (199999.9 4470000)",
                "MULTIPOINT (440000 4470000)",
                "LINESTRING (440000 4470000, 440001 4470000)",
                "POLYGON ((440000 4470000, 441000 4470000, 440000 4470000))",
                f"MULTIPOLYGON (({PROJECTED_RING}), EMPTY)",
            ],
            layer="broken",
        ),
    ],
    "contours": _make_features(
        ["LINESTRING (440600 4474600, 440600 4474600)", "LINESTRING (440000 4474000)"],
        nm_cota=nan,
    ),
    "roads": _make_features(["LINESTRING (-3 41, -2 41)"], road="bypass"),
    "traffic_sensors": _make_features(
        ["MULTILINESTRING ((-3 41, -3 41.5), (-2.5 41.5, -2.5 41))", "POINT (-3 41.5)"],
        hp_t=" 8 ",
        valor_hp_t="1e3",
    ),
}


def copy_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy the tables from `source` to `target`, appending the edge-case rows."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = [
            row | {"fid": 10**9 + n}
            for n, row in enumerate(EDGE_CASE_ROWS.get(name, []))
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)


def copy_tables(source: Path, target: Path, *empty_tables: str) -> str:
    """Copy the tables from `source` to `target`, writing only the schema for `empty_tables`."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table[:0] if name in empty_tables else table, target / f"{name}.parquet"
        )
    return str(target)

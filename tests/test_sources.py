"""Tests for raw file formats, the submission, the run log and storage, using synthetic data."""

import json
import struct
from pathlib import Path

import pytest

from landloom.queries import loading
from landloom.schema import CENSUS_VALUE_COLUMNS
from landloom.sources import shapefiles
from landloom.sources.plot_files import read_plot_files
from landloom.sources.run_log import log_run, read_run_log
from landloom.sources.shapefiles import read_shapefile_folders
from landloom.storage import ScratchTables, shared_folder
from tests.odd_rows import line

CLOCKWISE_RING = [(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 1)]
ISLAND = [(20, 0), (20, 1), (21, 1), (20, 0)]


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def point(x: float, y: float) -> bytes:
    return struct.pack("<i2d", 1, x, y)


def encode_multipart_shape(shape_type: int, *parts: list) -> bytes:
    offsets = [sum(map(len, parts[:i])) for i in range(len(parts))]
    coords = [coord for part in parts for vertex in part for coord in vertex]
    header = struct.pack("<i32x2i", shape_type, len(parts), len(coords) // 2)
    return header + struct.pack(f"<{len(offsets)}i{len(coords)}d", *offsets, *coords)


def make_shapefile(
    stem: str, records: list[bytes], label: bytes, field=b"ETIQUETA"
) -> dict[str, bytes]:
    shp = shx = struct.pack(">i96x", 9994)
    for record_no, record in enumerate(records, 1):
        shx += struct.pack(">2i", len(shp) // 2, len(record) // 2)
        shp += struct.pack(">2i", record_no, len(record) // 2) + record
    dbf_header = struct.pack(
        "<4xIHH20x11sc4xB15xc", len(records), 65, 21, field, b"C", 20, b"\r"
    )
    dbf = dbf_header + (b" " + label.ljust(20)) * len(records)
    return {f"{stem}.shp": shp, f"{stem}.shx": shx, f"{stem}.dbf": dbf}


def test_parses_plot_text_files(spark, tmp_path):
    files = {
        "plot_files/north train+1.txt": "\r\n".join(
            ["ID|X|Y", line("a"), "", line("b", x="?")]
        ),
        "plot_files/south.txt": line("c", tail="3") + "\n",
    }
    parsed_df = loading.parse_plot_files(spark, write_files(tmp_path, files))
    assert sorted(
        parsed_df.select("file_name", "line_no", "status", "id").collect()
    ) == [
        ("north train+1.txt", 1, "header", None),
        ("north train+1.txt", 2, "ok", "a"),
        ("north train+1.txt", 3, "blank", None),
        ("north train+1.txt", 4, "bad_field", None),
        ("south.txt", 1, "ok", "c"),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    write_files(tmp_path, {"train.txt": "".join(f"{n}\n" for n in range(1, 3001))})
    lines_df = read_plot_files(session, str(tmp_path))
    assert (
        lines_df.filter("line_no = int(line_text)").count() == lines_df.count() == 3000
    )


def test_loads_census_csv_with_quoted_fields(spark, tmp_path):
    header = ",".join(
        ["row_no", "codigo_postal", "codigo_municipio", *CENSUS_VALUE_COLUMNS]
    )
    row = '1,28001,7,"4,5","not\n""known""",-, 2.5 ,30,100,900,"32,450",1,2,3,4,'
    write_files(tmp_path, {"census.csv": f"{header}\n{row}\n"})
    (census_row,) = (
        loading.load_census(spark, str(tmp_path))
        .select(*CENSUS_VALUE_COLUMNS)
        .collect()
    )
    assert census_row == (None, None, None, 2.5, 30, 100, 900, 32450, 1, 2, 3, 4, None)


def test_loads_bus_feeds_from_ntriples_and_rdf_xml(spark, tmp_path):
    files = {
        "bus_feeds/urban.nt": '<a> <at> "40.5\\t-3.5"@es .\n<a> <name> "2 Mayo" .\n<a> <b> <c> .',
        "bus_feeds/interurban.rdf": '<R><S rdf:about="z"><g:at>41 -4</g:at><n>7</n></S></R>',
    }
    stops_df = loading.load_bus_stops(spark, write_files(tmp_path, files)).drop("obj")
    assert sorted(stops_df.collect()) == [
        ("interurban", "z", "g:at", -4, 41),
        ("urban", "a", "at", -3.5, 40.5),
    ]


def test_corrupt_poi_layer_does_not_block_other_layers(spark, tmp_path):
    files = {
        "pois/bars 50%/a.csv": 'fid,etiqueta,wkt\n1,"Peña, ""La""",POINT (440000 4470000)\n?,,\n',
        **make_shapefile(
            "pois/parks/parks", [point(440000, 4470000)], "Jardín".encode("latin1")
        ),
        "pois/broken/broken.shp": b"no shapefile",
    }
    pois_df = loading.load_poi_layers(spark, write_files(tmp_path, files)).select(
        "layer", "etiqueta"
    )
    assert sorted(pois_df.collect()) == [
        ("bars 50%", 'Peña, "La"'),
        ("parks", "Jardín"),
    ]


def test_loads_postal_shapefiles_only_in_geographic_crs(spark, tmp_path, caplog):
    records = [encode_multipart_shape(5, CLOCKWISE_RING, HOLE)]
    files = {
        **make_shapefile(
            "postal_areas/degrees/map", records, b"28001.000", b"geocodigo"
        ),
        "postal_areas/degrees/map.prj": 'GEOGCS["GCS_WGS_1984"]',
        **make_shapefile("postal_areas/metres/map", records, b"28002", b"geocodigo"),
        "postal_areas/metres/map.prj": 'PROJCS["ETRS89_UTM_zone_30N"]',
    }
    areas_df = loading.postal_code_areas(spark, write_files(tmp_path, files))
    assert areas_df.collect() == [(28001, 80.5, 1)]
    assert "Skipping layer metres of postal_areas: it is in EPSG:25830" in caplog.text


def test_loads_only_layers_in_expected_projection(spark, tmp_path, caplog):
    crs_by_layer = {
        "new": "ETRS89_UTM_zone_30N",
        "old": "ED50_UTM_zone_30N",
        "west": "ETRS89_UTM_zone_29N",
    }
    files = {
        f"pois/{layer}/map.prj": f'PROJCS["{crs}"]'
        for layer, crs in crs_by_layer.items()
    }
    for layer in crs_by_layer:
        files |= make_shapefile(f"pois/{layer}/map", [point(440000, 4470000)], b"")
    pois_df = loading.load_poi_layers(spark, write_files(tmp_path, files))
    assert sorted(row.layer for row in pois_df.collect()) == ["new", "old"]
    assert "Skipping layer west of pois: it is in ETRS89_UTM_zone_29N" in caplog.text
    assert "Layer old of pois is on the ED50 datum" in caplog.text


def test_unreadable_file_fails_only_its_layer(spark, tmp_path, monkeypatch):
    def list_layers_with_missing_file(*args):
        layers_df = original_list_layers(*args)
        return layers_df.selectExpr(
            "* EXCEPT (shp)", "replace(shp, 'lost/map', 'lost/gone') AS shp"
        )

    original_list_layers = shapefiles._list_layers
    monkeypatch.setattr(shapefiles, "_list_layers", list_layers_with_missing_file)
    files = make_shapefile("lost/map", [point(1, 2)], b"") | make_shapefile(
        "sound/map", [point(1, 2)], b""
    )
    features_df, failures_df = read_shapefile_folders(
        spark, write_files(tmp_path, files)
    )
    assert [row.layer for row in features_df.collect()] == ["sound"]
    assert dict(failures_df.collect())["lost"].startswith(
        "the .shp file cannot be opened"
    )


def test_reads_shapefiles_in_splits_and_reports_failures(spark, tmp_path):
    records = [
        encode_multipart_shape(5, CLOCKWISE_RING, ISLAND, HOLE),
        struct.pack("<i", 0),
        encode_multipart_shape(3, HOLE[:2]),
    ]
    intact_files = make_shapefile("cut/cut", [point(1, 2)] * 3, b"")
    files = {
        **make_shapefile("areas/first", records, "Ñu".encode()),
        **make_shapefile("areas/second", [point(1, 2)], b""),
        "areas/first.cpg": "UTF-8\n",
        "areas/first.prj": 'PROJCS["ETRS89_UTM_zone_30N",GEOGCS["GCS_ETRS_1989"]]',
        **intact_files,
        "cut/cut.shp": intact_files["cut/cut.shp"][:-4],
        "bare/readme.txt": "nothing here",
    }
    root = write_files(tmp_path, files)
    features_df, failures_df = read_shapefile_folders(spark, root, records_per_task=2)

    rows = features_df.orderBy("feature_no").collect()
    assert {(r.layer, r.crs, r.attributes["ETIQUETA"]) for r in rows} == {
        ("areas", "EPSG:25830", "Ñu")
    }
    assert [row.wkt and row.wkt.replace(".0", "") for row in rows] == [
        "MULTIPOLYGON (((0 0, 0 9, 9 9, 9 0, 0 0), (1 1, 2 1, 2 2, 1 1)), "
        "((20 0, 20 1, 21 1, 20 0)))",
        None,
        "LINESTRING (1 1, 2 1)",
    ]
    expected_errors = {
        "bare": "the .shp file is missing",
        "cut": "the .shp file is cut off",
    }
    assert dict(failures_df.collect()) == expected_errors


def test_run_log_is_append_only(output):
    log_run(output, "first", {"f1": 0.5}, {"trees": 3})
    log_run(output, "second", {"f1": 1})
    entries = read_run_log(output).orderBy("logged_at").collect()
    assert [
        (entry.run, entry.metrics, json.loads(entry.settings)) for entry in entries
    ] == [
        ("first", {"f1": 0.5}, {"trees": 3}),
        ("second", {"f1": 1}, {}),
    ]


@pytest.mark.parametrize("name", ["..", "a/../../b", "", "/a"])
def test_entry_paths_must_be_inside_folder(output, name):
    with pytest.raises(ValueError, match="inside"):
        output.path_of(name)


def test_write_table_does_not_overwrite_unrelated_files(spark, output):
    write_files(Path(output.path), {"census/notes.txt": "mine", "anchors": "mine too"})
    for table_name in ("census", "anchors"):
        with pytest.raises(FileExistsError):
            output.write_table(table_name, spark.range(1))
    assert Path(output.path, "census/notes.txt").read_text() == "mine"


def test_scratch_tables_use_shared_folder_and_are_deleted_unless_kept(spark):
    with ScratchTables(spark) as scratch:
        temp_df = scratch.store(spark.range(5))
        retained_df = scratch.keep(temp_df.selectExpr("id * 2 AS id"))
        temp_path, retained_path = (
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (temp_df, retained_df)
        )
    assert retained_df.groupBy().sum().first()[0] == 20
    assert (
        retained_path.is_relative_to(shared_folder(spark).removeprefix("file:"))
        and not temp_path.exists()
    )

"""Parallel reader for ESRI shapefiles stored as one folder per layer.

Spark lists the files and splits each layer into record ranges based on the size of its index file.
Each task reads only the bytes for its range, so large layers are distributed like splittable files.
"""

import codecs
import struct
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landloom.functions.values import trim_whitespace
from landloom.operators.ranking import ordered_rank
from landloom.storage import prepare_lookup_table, materialize

RECORDS_PER_TASK = 50_000
# Each task decodes its range in chunks of about this many bytes of geometry and attribute data.
READ_CHUNK_BYTES = 1 << 20

_FEATURE_SCHEMA = pa.schema(
    [
        ("layer", pa.string()),
        ("record_no", pa.int64()),
        ("feature_no", pa.int64()),
        ("crs", pa.string()),
        ("attributes", pa.map_(pa.string(), pa.string())),
        ("wkt", pa.string()),
        ("error", pa.string()),
    ]
)

# From the shapefile specification: file code, header and index entry sizes, and shape types.
# The Z and M variants add 10 or 20 to the type code and begin with the same XY coordinates.
_FILE_CODE = 9994
_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8
_NULL = 0
_POINT = 1
_POLYLINE = 3
_POLYGON = 5
_MULTIPOINT = 8

_CRS = """CASE
    WHEN prj RLIKE '(?is)^PROJCS.{2}ETRS[^,]*UTM.zone.30N' THEN 'EPSG:25830'
    WHEN prj RLIKE '(?is)^PROJCS.{2}ED.?(19)?50[^,]*UTM.zone.30N' THEN 'EPSG:23030'
    WHEN prj RLIKE '(?is)^GEOGCS[^,]*WGS.?(19)?84' THEN 'EPSG:4326'
    ELSE regexp_extract(prj, '"([^"]*)"', 1)
END"""


def layer_name_from_uri(uri: str) -> str:
    """Build a SQL expression that extracts the parent folder name from a percent-encoded URI."""
    return f"url_decode(replace(element_at(split({uri}, '/'), -2), '+', '%2B'))"


def read_shapefile_folders(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    records_per_task: int = RECORDS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Read the first shapefile in each folder under `path`; return features and failed layers.

    Features have layer, record_no, feature_no (across all layers), crs, attributes and wkt.
    Failures have layer and error; any error in a layer excludes all of its features. `encoding` is
    the fallback when no .cpg or .cst file specifies one.
    """
    layers = ordered_rank(_list_layers(spark, path), [], ["layer"], ["records"])
    starts_expr = f"sequence(0, greatest(records - 1, 0), {records_per_task})"
    ranges = layers.withColumns(
        {"encoding": F.coalesce("encoding", F.lit(encoding)), "crs": F.expr(_CRS)}
    ).selectExpr("*", f"explode({starts_expr}) AS start")
    ranges = ranges.selectExpr(
        "*", f"least(start + {records_per_task}, records) AS stop"
    )
    num_records = layers.selectExpr("coalesce(sum(records), 0)").first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_records // RECORDS_PER_TASK
    )
    df = ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_FEATURE_SCHEMA)
    )
    df = materialize(df)
    failures = (
        df.dropna(subset="error").groupBy("layer").agg(F.min("error").alias("error"))
    )
    return (
        df.join(prepare_lookup_table(failures), "layer", "anti").drop("error"),
        failures,
    )


def _list_layers(spark: SparkSession, path: str) -> DataFrame:
    """Return the URIs, sidecar contents and record count of the first shapefile in each folder."""
    files = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/*/*")
    files = files.selectExpr("_metadata.file_path AS uri", "length", "content")
    is_sidecar = "uri RLIKE '(?i)[.](prj|cpg|cst)$'"
    sidecars = files.where(f"length < 65536 AND {is_sidecar}").selectExpr(
        "uri", f"""{trim_whitespace("decode(content, 'ISO-8859-1')")} AS text"""
    )

    def max_for_extension(extension: str, expr: str) -> str:
        return f"max({expr}) FILTER (WHERE uri RLIKE '(?i)[.]({extension})$')"

    agg_exprs = {
        extension: max_for_extension(extension, "uri")
        for extension in ("shp", "shx", "dbf")
    }
    agg_exprs |= {
        "prj": max_for_extension("prj", "text"),
        "encoding": max_for_extension("cpg|cst", "text"),
    }
    entry_count_expr = max_for_extension(
        "shx", f"(length - {_HEADER_BYTES}) DIV {_INDEX_ENTRY_BYTES}"
    )
    agg_exprs["records"] = f"greatest({entry_count_expr}, 0)"
    return (
        files.select("uri", "length")
        .unionByName(sidecars, allowMissingColumns=True)
        .groupBy(
            F.expr(layer_name_from_uri("uri")).alias("layer"),
            F.regexp_replace("uri", "[.][^./]*$", "").alias("stem"),
        )
        .agg(*[F.expr(sql).alias(name) for name, sql in agg_exprs.items()])
        .groupBy("layer")
        .agg(
            F.min_by(F.struct(*agg_exprs), F.expr("struct(shp IS NULL, stem)")).alias(
                "first"
            )
        )
        .select("layer", "first.*")
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in batch.to_pylist()):
        try:
            for chunk in _split_range(part):
                yield pa.RecordBatch.from_pylist(_read_features(chunk), _FEATURE_SCHEMA)
        except (ValueError, LookupError, struct.error) as error:
            failure = {"layer": part["layer"], "error": str(error)}
            yield pa.RecordBatch.from_pylist([failure], _FEATURE_SCHEMA)


def _split_range(part: dict) -> Iterator[dict]:
    """Split a record range into chunks, each with its shapes' byte `offsets` and `lengths`."""
    if struct.unpack(">i", _read_bytes(part, "shp", 0, 4))[0] != _FILE_CODE:
        raise ValueError("the .shp file is not a shapefile")
    range_start = part["start"]
    num_records = part["stop"] - part["start"]
    index_entries = _read_bytes(
        part,
        "shx",
        _HEADER_BYTES + range_start * _INDEX_ENTRY_BYTES,
        num_records * _INDEX_ENTRY_BYTES,
    )
    # The index stores offsets and lengths in 16-bit words, so convert them to bytes.
    offsets, lengths = (
        np.frombuffer(index_entries, ">i4").reshape(-1, 2).T.astype(np.int64) * 2
    )
    (dbf_record_size,) = struct.unpack("<10xH", _read_bytes(part, "dbf", 0, 12))
    boundaries = (
        np.flatnonzero(
            np.diff((lengths + dbf_record_size).cumsum() // READ_CHUNK_BYTES)
        )
        + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), num_records]):
        byte_ranges = {"offsets": offsets[start:stop], "lengths": lengths[start:stop]}
        yield part | byte_ranges | {
            "start": range_start + start,
            "stop": range_start + stop,
        }


def _read_features(part: dict) -> list[dict]:
    records = zip(
        range(part["start"], part["stop"]), _read_shapes(part), _attributes(part)
    )
    return [
        {
            "layer": part["layer"],
            "record_no": index + 1,
            "feature_no": part["records_before"] + index + 1,
            "crs": part["crs"],
            "attributes": attributes,
            "wkt": wkt,
        }
        for index, wkt, attributes in records
        if attributes is not None
    ]


def _read_bytes(part: dict, extension: str, offset: int, size: int) -> bytes:
    if part[extension] is None:
        raise ValueError(f"the .{extension} file is missing")
    uri = urlsplit(part[extension])
    if uri.scheme == "file":
        file_system = pyarrow.fs.LocalFileSystem()
        path = unquote(uri.path)
    else:
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            uri.geturl().replace("s3a:", "s3:", 1)
        )
    try:
        file = file_system.open_input_file(path)
    except OSError as error:
        raise ValueError(f"the .{extension} file cannot be opened: {error}") from error
    with file:
        if min(offset, size) < 0 or offset + size > file.size():
            raise ValueError(f"the .{extension} file is cut off")
        return file.read_at(size, offset)


def _read_shapes(part: dict) -> list[str | None]:
    offsets = part["offsets"]
    lengths = part["lengths"]
    if not len(offsets):
        return []
    # Every record starts with an 8-byte header.
    start = int(offsets.min())
    stop = int((offsets + lengths).max()) + 8
    content = memoryview(_read_bytes(part, "shp", start, stop - start))
    return [
        _record_to_wkt(content[offset : offset + length])
        for offset, length in zip(offsets - start + 8, lengths)
    ]


def _format_wkt_list(items) -> str:
    return f"({', '.join(items)})"


def _format_wkt_coordinates(vertices: np.ndarray) -> str:
    return _format_wkt_list(f"{x!r} {y!r}" for x, y in vertices.reshape(-1, 2).tolist())


def _record_to_wkt(record: memoryview) -> str | None:
    (shape_type,) = struct.unpack_from("<i", record)
    base_type = shape_type % 10 if 0 <= shape_type < 30 else None
    if base_type == _NULL:
        return None
    if base_type == _POINT:
        return f"POINT {_format_wkt_coordinates(np.frombuffer(record, '<f8', 2, 4))}"
    if base_type == _MULTIPOINT:
        (num_points,) = struct.unpack_from("<i", record, 36)
        points = _format_wkt_coordinates(
            np.frombuffer(record, "<f8", 2 * num_points, 40)
        )
        return f"POINT {points}" if num_points == 1 else f"MULTIPOINT {points}"
    if base_type not in (_POLYLINE, _POLYGON):
        raise ValueError(f"shape type {shape_type} is not supported")
    num_paths, num_points = struct.unpack_from("<2i", record, 36)
    vertices = np.frombuffer(record, "<f8", 2 * num_points, 44 + 4 * num_paths).reshape(
        -1, 2
    )
    paths = np.split(vertices, np.frombuffer(record, "<i4", num_paths, 44)[1:])
    if base_type == _POLYLINE:
        wkt_type = "LINESTRING"
        members = [_format_wkt_coordinates(line) for line in paths]
    else:
        wkt_type = "POLYGON"
        members = [
            _format_wkt_list(map(_format_wkt_coordinates, rings))
            for rings in _group_rings_into_polygons(paths)
        ]
    return (
        f"{wkt_type} {members[0]}"
        if len(members) == 1
        else f"MULTI{wkt_type} {_format_wkt_list(members)}"
    )


def _clockwise_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[:1]).T
    return float(x[1:] @ y[:-1] - x[:-1] @ y[1:])


def _ring_contains(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    intersects_right = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1])
    return bool(np.count_nonzero(((y[:-1] > 0) != (y[1:] > 0)) & intersects_right) % 2)


def _group_rings_into_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Assign each hole to the smallest exterior (clockwise) ring that contains it.

    A hole with no enclosing ring becomes a separate polygon.
    """
    polygons = [[ring] for ring in rings if not _clockwise_area(ring) < 0]
    for hole in (ring for ring in rings if _clockwise_area(ring) < 0):
        enclosing_polygons = [
            p for p in polygons if _ring_contains(p[0], hole[:2].mean(axis=0))
        ]
        if enclosing_polygons:
            min(
                enclosing_polygons, key=lambda polygon: abs(_clockwise_area(polygon[0]))
            ).append(hole)
        else:
            polygons.append([hole])
    return polygons


def _attributes(part: dict) -> list[dict | None]:
    """Read a range of dBASE records as dicts of field name to string; deleted records are None."""
    code_page = part["encoding"]
    encoding = codecs.lookup(
        f"cp{code_page}" if code_page.isdigit() else code_page
    ).name
    num_records, header_size, record_size = struct.unpack(
        "<4xIHH", _read_bytes(part, "dbf", 0, 12)
    )
    if num_records != part["records"]:
        raise ValueError(
            f"{num_records} attribute records do not match {part['records']} shapes"
        )
    header = _read_bytes(part, "dbf", 0, header_size)
    field_slices = {}
    field_offset = 1
    for offset in range(32, header_size - 32, 32):
        if header[offset] == ord("\r"):
            break
        name, length = (
            header[offset : offset + 11].split(b"\0")[0].decode(encoding),
            header[offset + 16],
        )
        field_slices[name] = slice(field_offset, field_offset + length)
        field_offset += length
    content = _read_bytes(
        part,
        "dbf",
        header_size + part["start"] * record_size,
        (part["stop"] - part["start"]) * record_size,
    )
    return [
        (
            None
            if record.startswith(b"*")
            else {
                name: record[field_slice].decode(encoding, "replace").strip(" \0")
                or None
                for name, field_slice in field_slices.items()
            }
        )
        for record in (
            content[offset : offset + record_size]
            for offset in range(0, len(content), record_size)
        )
    ]

"""Readers for bus stop feeds, published as RDF triples with coordinates in their literals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.values import (
    WHITESPACE_PATTERN,
    NUMBER_PATTERN,
    evaluate_once,
    matches,
    parse_number,
    trim_whitespace,
)
from landloom.storage import Folder

_FEED = "substring_index(_metadata.file_name, '.', 1) AS feed"


def _read_n_triples(spark: SparkSession, pattern: str) -> DataFrame:
    triple_regex = r'^\s*<?([^\s>#][^\s>]*)>?\s+<([^>]*)>\s+(?:(")((?:[^"\\]++|\\.)*+)"|<?([^\s>]+))'

    def extract_group(group: int) -> str:
        return f"regexp_extract(value, r'{triple_regex}', {group})"

    literal_expr = (
        f"""from_json(concat('["', {extract_group(4)}, '"]'), 'array<string>')[0]"""
    )
    return (
        spark.read.text(pattern)
        .filter(f"value RLIKE r'{triple_regex}'")
        .selectExpr(
            f"{extract_group(1)} AS subj",
            f"{extract_group(2)} AS pred",
            f"if({extract_group(3)} = '', {extract_group(5)}, coalesce({literal_expr}, {extract_group(4)})) AS obj",
            f"{extract_group(3)} != '' AS is_literal",
            _FEED,
        )
    )


def _read_xml_literals(spark: SparkSession, pattern: str) -> DataFrame:
    """Split RDF/XML by subject and extract text-only elements as literal triples."""
    element_regex = r"r'<([\w:.-]++)[^<>]*+>([^<]++)</\1>'"
    extract_exprs = ", ".join(
        f"regexp_extract_all(value, {element_regex}, {group})" for group in (1, 2)
    )
    return spark.read.text(pattern, lineSep="rdf:about=").selectExpr(
        r"regexp_extract(value, r'^([\x22\x27])(.*?)\1', 2) AS subj",
        f"inline(arrays_zip({extract_exprs})) AS (pred, obj)",
        "true AS is_literal",
        _FEED,
    )


def read_bus_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read all `<feed>.nt` and `<feed>.rdf` files in a folder into one DataFrame of triples."""
    folder = Folder(spark, path)
    readers = {"*.nt": _read_n_triples, "*.rdf": _read_xml_literals}
    feeds = [
        reader(spark, folder.path_of(pattern))
        for pattern, reader in readers.items()
        if folder.names(pattern)
    ]
    if not feeds:
        raise FileNotFoundError(f"No .nt or .rdf feed in {path}")
    return reduce(DataFrame.unionByName, feeds)


def bus_stops(triples: DataFrame) -> DataFrame:
    """Extract stops from distinct triples whose literal is exactly a latitude-longitude pair."""
    is_coordinate_pair = matches(
        "obj",
        f"{WHITESPACE_PATTERN}*+{NUMBER_PATTERN}{WHITESPACE_PATTERN}++{NUMBER_PATTERN}{WHITESPACE_PATTERN}*+",
    )
    coordinate_triples = triples.filter(f"is_literal AND {is_coordinate_pair}").select(
        "feed", "subj", "pred", "obj"
    )
    tokens = f"split({trim_whitespace('obj')}, r'{WHITESPACE_PATTERN}+')"
    stops = evaluate_once(
        coordinate_triples.distinct(),
        lon=parse_number(f"{tokens}[1]"),
        lat=parse_number(f"{tokens}[0]"),
    )
    return stops.dropna(subset=["lon", "lat"])

"""Read and parse pipe-delimited plot files using an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.values import (
    WHITESPACE_PATTERN,
    NUMBER_PATTERN,
    evaluate_once,
    matches,
    trim_whitespace,
)
from landloom.schema import MEASURE_COLUMNS, PLOT_FILE_FIELDS
from landloom.storage import prepare_lookup_table, materialize

LINE_KEY = ["file_name", "line_no"]
LINE_COLUMNS = [*LINE_KEY, "file_kind", "exported_at"]
FIELDS = list(PLOT_FILE_FIELDS)
IS_LABELLED = "(file_kind = 'train')"

_COORDINATE_PATTERN = (
    f"[|]{WHITESPACE_PATTERN}*+[+-]?+[0-9]{{1,18}}+{WHITESPACE_PATTERN}*+"
)
_MEASURE_PATTERN = (
    f"[|]{WHITESPACE_PATTERN}*+(?:{NUMBER_PATTERN}|NA)?+{WHITESPACE_PATTERN}*+"
)
# Validates the format of all numeric fields in a line with a single regex match.
_VALID_LINE_PATTERN = f"(?s)[^|]*+(?:{_COORDINATE_PATTERN}){{2}}+(?:{_MEASURE_PATTERN}){{{len(MEASURE_COLUMNS)}}}+[|].*+"


def read_plot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plot files as numbered lines; large files are read in parallel.

    A file is labelled if its name contains 'train'. Its modification time is used as `exported_at`.
    """
    lines = materialize(
        spark.read.text(folder).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_modification_time AS exported_at",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value",
        )
    )
    preceding_line_count = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - lines"
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.min("position").alias("start"))
        .selectExpr(
            "file_name", "block", f"{preceding_line_count} + 1 - start AS shift"
        )
    )
    return lines.join(
        prepare_lookup_table(block_offsets), ["file_name", "block"]
    ).selectExpr(
        "file_name",
        "position + shift AS line_no",
        "if(contains(file_name, 'train'), 'train', 'test') AS file_kind",
        "exported_at",
        "value AS line_text",
    )


def _field(name: str) -> str:
    """Build a SQL expression for a field's trimmed text, or null if missing, empty or 'NA'."""
    trimmed_expr = trim_whitespace(f"get(fields, {FIELDS.index(name)})")
    return f"if({trimmed_expr} IN ('', 'NA'), NULL, {trimmed_expr})"


_STATUS = f"""CASE
    WHEN line_text IS NULL OR {trim_whitespace("line_text")} = '' THEN 'blank'
    WHEN {_field("id")} = 'ID' THEN 'header'
    WHEN size(fields) != {len(FIELDS)} - int(NOT {IS_LABELLED}) THEN 'field_count'
    WHEN {_field("id")} IS NULL
        OR {IS_LABELLED} AND {_field("clase")} IS NULL
        OR greatest(array_max(measures), -array_min(measures)) = double('inf')
        OR NOT {matches("line_text", _VALID_LINE_PATTERN)} THEN 'bad_field'
    ELSE 'ok'
END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and validate lines, adding a `status` and, if it is 'ok', the typed fields.

    Only rejected lines keep their raw text. `lines` may be a streaming DataFrame.
    """
    measures_expr = (
        f"slice(fields, {FIELDS.index(MEASURE_COLUMNS[0]) + 1}, {len(MEASURE_COLUMNS)})"
    )
    lines = lines.dropDuplicates(LINE_KEY) if lines.isStreaming else lines.distinct()
    lines = evaluate_once(lines, fields=r"split(line_text, r'\|')")
    lines = evaluate_once(lines, measures=f"try_cast({measures_expr} AS array<double>)")
    lines = evaluate_once(lines, status=_STATUS)

    column_exprs = {
        name: f"cast({_field(name)} AS {data_type})"
        for name, data_type in PLOT_FILE_FIELDS.items()
    }
    column_exprs |= {
        name: f"get(measures, {index})" for index, name in enumerate(MEASURE_COLUMNS)
    }
    column_exprs["absent_measures"] = (
        f"{len(MEASURE_COLUMNS)} - size(array_compact(measures))"
    )
    return lines.selectExpr(
        *LINE_COLUMNS,
        "status",
        "if(status = 'ok', NULL, line_text) AS line_text",
        *[
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ],
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines with all their fields."""
    return parsed_df.filter("status = 'ok'").select(*LINE_COLUMNS, *FIELDS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_df.filter("status != 'ok'").selectExpr(
        *LINE_COLUMNS, "status AS reason", "line_text"
    )

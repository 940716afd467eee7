"""Streaming queries over the lines of delivered files.

No query uses a watermark: late lines are always processed, and duplicates are dropped no matter
when they arrive. The state store therefore holds every line's key, distributed evenly across the
cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landloom.operators.calibration import Calibration
from landloom.plans.deliveries import CurrentPlots
from landloom.sources.plot_files import (
    IS_LABELLED,
    get_rejected_lines,
    get_valid_lines,
    parse_lines,
)
from landloom.storage import Folder, cached
from landloom.streaming.runner import append_batch, publish_table, start_foreach_batch

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(exported_at) / 86400)))"


def start_calibration(
    lines_df: DataFrame,
    calibration: Calibration,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append georeferenced valid lines to `calibrated` and rejected lines to `quarantined`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            append_batch(
                output,
                "calibrated",
                calibration.locate(get_valid_lines(parsed_df)),
                batch_id,
            )
            append_batch(output, "quarantined", get_rejected_lines(parsed_df), batch_id)

    return start_foreach_batch(
        parse_lines(lines_df), write_batch, output, "calibration", trigger_interval
    )


def start_plot_upserts(
    lines_df: DataFrame, output: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into `current_plots`, which handles its own deduplication."""
    current_plots = CurrentPlots(output / "current_plots")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(get_valid_lines(parse_lines(batch_df))) as valid_df:
            current_plots.merge(valid_df)

    return start_foreach_batch(
        lines_df, upsert_batch, output, "upserts", trigger_interval
    )


def start_class_distribution(
    lines_df: DataFrame, output: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_class_mix`: labelled line counts and daily shares by export day and class."""
    counts_df = (
        get_valid_lines(parse_lines(lines_df.filter(IS_LABELLED)))
        .selectExpr(f"{_UTC_DAY} AS export_day", "clase")
        .groupBy("export_day", "clase")
        .agg(F.expr("count(*) AS line_count"))
    )
    share_expr = (
        "line_count / sum(line_count) OVER (PARTITION BY export_day) AS class_share"
    )

    def publish_totals(totals_df: DataFrame, _: int) -> None:
        publish_table(output, "daily_class_mix", totals_df.selectExpr("*", share_expr))

    return start_foreach_batch(
        counts_df, publish_totals, output, "class_mix", trigger_interval, "complete"
    )

"""Label, one-hot and target encoding for classes and categorical columns.

Category lookup tables grow with the area covered, so they are joined in Spark and never collected
to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.values import ABSENT, constant, double
from landloom.operators.ranking import ordered_rank
from landloom.storage import (
    Folder,
    collect_bounded,
    prepare_lookup_table,
    create_small_dataframe,
)

MAX_CLASSES = 10_000

_CATEGORY_KEY = ["column_name", "category"]
_CLASS_BALANCE_SCHEMA = "clase string, label_code int, plot_count bigint, class_share double, class_weight double"


@dataclass(frozen=True)
class Labels:
    """A label encoder holding the plot count of each class, with classes in code point order."""

    counts: dict[str, int]

    @classmethod
    def fit(cls, plots: DataFrame) -> "Labels":
        """Count the plots for each value of `clase`."""
        counts = collect_bounded(plots.groupBy("clase").count(), MAX_CLASSES, "classes")
        return cls(dict(sorted(counts)))

    @property
    def names(self) -> list[str]:
        """Class names, ordered by label code."""
        return list(self.counts)

    def code(self, name: str = "clase") -> Column:
        """Encode a column of class names as zero-based label codes."""
        position = F.array_position(constant(self.names, "array<string>"), F.col(name))
        return (position - 1).cast("int")

    def name(self, code: Column) -> Column:
        """Decode label codes to class names."""
        return F.get(constant(self.names, "array<string>"), code)

    def balance(self, spark: SparkSession) -> DataFrame:
        """Return each class's label code, plot count, share and balanced class weight."""
        total = sum(self.counts.values())
        rows = [
            {
                "clase": name,
                "label_code": code,
                "plot_count": count,
                "class_share": count / total,
                "class_weight": total / (len(self.counts) * count),
            }
            for code, (name, count) in enumerate(self.counts.items())
        ]
        return create_small_dataframe(spark, rows, _CLASS_BALANCE_SCHEMA)

    def save(self, folder: Folder) -> None:
        """Save the label codes so that predictions can be decoded later."""
        folder.write_document("label_codes", self.counts)

    @classmethod
    def load(cls, folder: Folder) -> "Labels":
        """Load saved label codes."""
        return cls(folder.read_document("label_codes"))


def _category(name: str) -> str:
    """Return SQL for a non-null join key that keeps null distinct from every string value."""
    return f"coalesce(concat('=', string({name})), '')"


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str, value=_category
) -> DataFrame:
    pairs = ", ".join(f"'{name}', {value(name)}" for name in columns)
    return df.selectExpr(
        *passthrough_cols, f"stack({len(columns)}, {pairs}) AS (column_name, category)"
    )


def _join_category_lookup(
    df: DataFrame,
    table: DataFrame,
    input_col: str,
    value: str,
    output_col: str,
    key=_category,
) -> DataFrame:
    """Left join a lookup table keyed by (column_name, category), adding `value` as `output_col`."""
    lookup_df = table.filter(F.col("column_name") == input_col).selectExpr(
        "category AS _category", f"{value} AS {output_col}"
    )
    return df.join(lookup_df, F.expr(f"{key(input_col)} = _category"), "left").drop(
        "_category"
    )


def category_counts(plots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count train and test rows per category, representing null as the string 'nan'."""
    categories = _unpivot_categories(
        plots, columns, "dataset", value=lambda name: f"coalesce(string({name}), 'nan')"
    )
    return categories.groupBy(*_CATEGORY_KEY).agg(
        *[
            F.count_if(F.col("dataset") == name).alias(f"{name}_rows")
            for name in ("train", "test")
        ]
    )


def with_dense_codes(df: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Add zero-based ordinal codes for each column in `outputs`, treating null as a category."""
    categories = _unpivot_categories(df, list(outputs)).distinct()
    codes = prepare_lookup_table(
        ordered_rank(categories, ["column_name"], ["category"])
    )
    for input_col, output_col in outputs.items():
        df = _join_category_lookup(df, codes, input_col, "rank", output_col)
    return df


def _indicator(name: str) -> str:
    return f"concat('{name}_', coalesce(string({name}), '{ABSENT}'))"


@dataclass(frozen=True)
class Indicators:
    """A one-hot encoder with one indicator per training category, indexed in name order."""

    sizes: dict[str, int]
    table: DataFrame

    @classmethod
    def fit(cls, plots: DataFrame, columns: Sequence[str]) -> "Indicators":
        """Build the indicator lookup table from the distinct values of `columns`."""
        indicator_names = _unpivot_categories(
            plots, columns, value=_indicator
        ).distinct()
        table = prepare_lookup_table(
            ordered_rank(indicator_names, ["column_name"], ["category"])
        )
        sizes = dict(table.groupBy("column_name").count().collect())
        return cls(
            {name: sizes.get(name, 0) for name in sorted(columns, key="{}_".format)},
            table,
        )

    def listed(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the indicators in long format, with one row per input row and encoded column.

        `indicator_no` is null for unseen categories.
        """
        offsets, offset = {}, 0
        for name, size in self.sizes.items():
            offsets[name], offset = offset, offset + size
        indicator_no = constant(offsets, "map<string, bigint>")[
            F.col("column_name")
        ] + F.col("rank")
        unpivoted_df = _unpivot_categories(
            df, list(self.sizes), *passthrough_cols, value=_indicator
        )
        return unpivoted_df.join(self.table, _CATEGORY_KEY, "left").select(
            *passthrough_cols,
            "column_name",
            F.col("category").alias("indicator_name"),
            indicator_no.alias("indicator_no"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `indicators`, a sparse one-hot vector in which unseen categories encode as zeros."""
        index_cols = [f"_{name}_place" for name in self.sizes]
        vector_cols = [f"_{name}_vector" for name in self.sizes]
        unseen_indices = {
            index_col: max(size, 1)
            for index_col, size in zip(index_cols, self.sizes.values())
        }
        for name, index_col in zip(self.sizes, index_cols):
            df = _join_category_lookup(
                df, self.table, name, "rank", index_col, key=_indicator
            )
        # Map unseen categories to the last index, which the encoder drops.
        max_index_df = df.sparkSession.range(1).withColumns(
            {c: F.lit(i) for c, i in unseen_indices.items()}
        )
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=vector_cols, dropLast=True
        ).fit(max_index_df)
        assembler = VectorAssembler(inputCols=vector_cols, outputCol="indicators")
        encoded_df = assembler.transform(encoder.transform(df.fillna(unseen_indices)))
        metadata = {"ml_attr": {"num_attrs": sum(unseen_indices.values())}}
        return encoded_df.drop(*index_cols, *vector_cols).withMetadata(
            "indicators", metadata
        )

    def save(self, folder: Folder) -> None:
        """Save the indicators for use on new plots."""
        folder.write_table("indicators", self.table)
        folder.write_document("indicator_counts", self.sizes)

    @classmethod
    def load(cls, folder: Folder) -> "Indicators":
        """Load saved indicators."""
        sizes = folder.read_document("indicator_counts")
        return cls(sizes, prepare_lookup_table(folder.read_table("indicators")))


@dataclass(frozen=True)
class TargetMeans:
    """A target encoder that maps each category to its smoothed mean label code.

    The prior is the global mean and has the weight of one plot. `outputs` maps each categorical
    column to its output column.
    """

    outputs: dict[str, str]
    prior: float | None
    table: DataFrame

    @classmethod
    def fit(cls, plots: DataFrame, outputs: dict[str, str]) -> "TargetMeans":
        """Sum and count `label_code` by category."""
        table = prepare_lookup_table(
            _unpivot_categories(plots, list(outputs), "label_code")
            .groupBy(*_CATEGORY_KEY)
            .agg(
                F.sum("label_code").alias("label_sum"), F.count("*").alias("plot_count")
            )
        )
        return cls(
            outputs,
            table.selectExpr("sum(label_sum) / sum(plot_count)").first()[0],
            table,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode out-of-sample rows, falling back to the prior for unseen categories."""
        prior = double(self.prior)
        for input_col, output_col in self.outputs.items():
            smoothed_mean = f"(label_sum + {prior}) / (plot_count + 1)"
            df = _join_category_lookup(
                df, self.table, input_col, smoothed_mean, output_col
            )
            df = df.withColumn(output_col, F.expr(f"coalesce({output_col}, {prior})"))
        return df

    def transform_ordered(self, plots: DataFrame) -> DataFrame:
        """Encode each training plot from the plots with a smaller id, to avoid target leakage.

        The result has id, label_code and the encoded columns.
        """
        unpivoted_df = _unpivot_categories(
            plots, list(self.outputs), "id", "label_code"
        )
        smoothed_mean = f"(label_code_before + {double(self.prior)}) / (rank + 1)"
        encodings = [
            F.expr(
                f"max({smoothed_mean}) FILTER (WHERE column_name = '{input_col}')"
            ).alias(output_col)
            for input_col, output_col in self.outputs.items()
        ]
        ranked_df = ordered_rank(unpivoted_df, _CATEGORY_KEY, ["id"], ["label_code"])
        return ranked_df.groupBy("id", "label_code").agg(*encodings)

    def save(self, folder: Folder) -> None:
        """Save the sums and counts for use on new plots."""
        folder.write_table("target_sums", self.table)
        folder.write_document(
            "target_encoding", {"outputs": self.outputs, "prior": self.prior}
        )

    @classmethod
    def load(cls, folder: Folder) -> "TargetMeans":
        """Load a saved target encoder."""
        settings = folder.read_document("target_encoding")
        return cls(
            **settings, table=prepare_lookup_table(folder.read_table("target_sums"))
        )

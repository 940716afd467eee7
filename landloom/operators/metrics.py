"""Classification metrics and ensemble voting."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.values import constant
from landloom.operators.encoding import MAX_CLASSES, Labels
from landloom.operators.ranking import ordered_rank
from landloom.storage import collect_bounded, materialize

F_BETAS = {"f1": 1.0, "f05": 0.5, "f2": 2.0}
CLASS_METRICS = ["precision", "recall", *F_BETAS]
METRICS = ["accuracy", *CLASS_METRICS]

_CLASS_PAIR_KEY = ["true_class", "predicted_class"]


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count `clase` against `predicted` for all observed classes, with row-normalized shares."""
    pairs = predictions.select("clase", "predicted").toDF(*_CLASS_PAIR_KEY)
    counts = materialize(
        pairs.groupBy(*_CLASS_PAIR_KEY).agg(F.count("*").alias("plot_count"))
    )
    classes = counts.select(
        F.explode(F.array(*_CLASS_PAIR_KEY)).alias("true_class")
    ).distinct()
    class_names = [
        row.true_class for row in collect_bounded(classes, MAX_CLASSES, "classes")
    ]
    all_pairs = classes.withColumn(
        "predicted_class", F.explode(constant(class_names, "array<string>"))
    )
    class_size = F.sum("plot_count").over(Window.partitionBy("true_class"))
    return (
        all_pairs.join(counts, _CLASS_PAIR_KEY, "left")
        .fillna(0, "plot_count")
        .withColumn("row_share", F.zeroifnull(F.try_divide("plot_count", class_size)))
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def class_scores(
    predictions: DataFrame, weight: str = "1", by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F-scores for each class in `clase` or `predicted`.

    `weight` is a SQL expression for each row's frequency weight. In the result, `actual` is the
    support, `claimed` counts predicted positives and `hits` counts true positives. A null
    prediction is a false negative, and a zero denominator gives 0. Metrics are computed separately
    for each group of the `by` columns.
    """
    metric_exprs = {
        "precision": _safe_divide("hits", "claimed"),
        "recall": _safe_divide("hits", "actual"),
    }
    for name, beta in F_BETAS.items():
        metric_exprs[name] = _safe_divide(
            f"{1 + beta**2}D * hits", f"{beta**2}D * actual + claimed"
        )
    stack_expr = """stack(2,
        truth, if(truth = predicted, times, 0L), times, 0L,
        predicted, 0L, 0L, times) AS (clase, hits, actual, claimed)"""
    return (
        predictions.selectExpr(
            *by, "clase AS truth", "predicted", f"bigint({weight}) AS times"
        )
        .filter("times > 0")
        .selectExpr(*by, stack_expr)
        .filter("clase IS NOT NULL")
        .groupBy(*by, "clase")
        .agg(*[F.sum(name).alias(name) for name in ("hits", "actual", "claimed")])
        .selectExpr("*", *[f"{sql} AS {name}" for name, sql in metric_exprs.items()])
    )


def macro_scores(predictions: DataFrame, weight: str = "1") -> dict[str, float]:
    """Compute accuracy and the macro averages of `class_scores`."""
    class_rows = collect_bounded(
        class_scores(predictions, weight), MAX_CLASSES, "classes"
    )
    if not class_rows:
        return dict.fromkeys(METRICS, 0.0)
    accuracy = sum(row.hits for row in class_rows) / sum(
        row.actual for row in class_rows
    )
    return {"accuracy": accuracy} | {
        name: fmean(row[name] for row in class_rows) for name in CLASS_METRICS
    }


def _explode_class_scores(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Explode `probabilities` into one (truth, clase, score) row per class.

    Rows are dropped unless they have a label and a finite score for every class.
    """
    is_finite = "forall(probabilities, p -> coalesce(abs(p) < double('inf'), false))"
    labelled_df = predictions.filter(
        f"clase IS NOT NULL AND size(probabilities) = {len(classes)}"
    )
    scores = labelled_df.filter(is_finite).selectExpr(
        *by, "clase AS truth", "posexplode(probabilities) AS (code, score)"
    )
    return scores.withColumn(
        "clase", constant(list(classes), "array<string>")[F.col("code")]
    )


def calibration(
    predictions: DataFrame,
    classes: Sequence[str],
    by: Sequence[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per class and probability bin.

    Only rows with a `clase` and a finite score for every class are used. Bins have equal width, are
    numbered from 0 and include their lower edge. Out-of-range scores go to the first or last bin.
    """
    bin_expr = F.expr(
        f"int(least(greatest(score * {num_bins}, 0), {num_bins - 1})) AS band_no"
    )
    return (
        _explode_class_scores(predictions, classes, by)
        .groupBy(*by, "clase", bin_expr)
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg("score").alias("mean_probability"),
            F.expr("avg(int(truth = clase)) AS true_share"),
        )
    )


def roc_auc(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest ROC AUC: the share of (positive, negative) pairs ranked correctly.

    Only rows with a `clase` and a finite score for every class are used. Ties count as half. To
    avoid generating the pairs, rows are counted by score and the positives at each score are
    multiplied by the cumulative count of lower-scoring negatives.
    """
    counts = (
        _explode_class_scores(predictions, classes, by)
        .groupBy(*by, "clase", "score")
        .agg(
            F.expr("count_if(truth = clase) AS own"),
            F.expr("count_if(truth != clase) AS other"),
        )
    )
    u_statistic = "sum(own * (other_before + other / 2))"
    return (
        ordered_rank(counts, [*by, "clase"], ["score"], ["other"])
        .groupBy(*by, "clase")
        .agg(
            F.sum("own").alias("positives"),
            F.sum("other").alias("negatives"),
            F.expr(f"try_divide({u_statistic}, double(sum(own)) * sum(other))").alias(
                "roc_auc"
            ),
        )
    )


def soft_vote(
    columns: list[str], num_classes: int, weights: list[float] | None = None
) -> Column:
    """Return the element-wise weighted mean of several class probability arrays."""
    weights = weights or [1] * len(columns)
    weighted_sums = [
        " + ".join(
            f"{weight}D * {name}[{code}]" for name, weight in zip(columns, weights)
        )
        for code in range(num_classes)
    ]
    means = ", ".join(
        f"({weighted_sum}) / {sum(weights)}D" for weighted_sum in weighted_sums
    )
    return F.expr(f"cast(array({means}) AS array<double>)")


def with_predicted_class(df: DataFrame, labels: Labels) -> DataFrame:
    """Add `predicted`, the most probable class (first on ties), and its `confidence`."""
    code = F.expr("int(array_position(probabilities, array_max(probabilities)) - 1)")
    confidence = F.array_max("probabilities")
    return df.withColumns({"predicted": labels.name(code), "confidence": confidence})

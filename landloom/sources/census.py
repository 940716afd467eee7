"""Read, clean and impute the manually maintained census sheet (one row per postal code)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.values import (
    double,
    finite_or_null,
    parse_number,
    with_expressions,
)
from landloom.schema import (
    CENSUS_VALUE_COLUMNS,
    MARITAL_SHARE_COLUMNS,
    TABLE_SCHEMAS,
    CENSUS_TEXT_COLUMNS,
)

# The only column that uses a comma as a thousands separator.
INCOME = "renta_media_por_hogar"


@dataclass(frozen=True)
class DonorImputationRule:
    """Copy column values from a neighbouring postal code, either always or only if any is null."""

    target: int
    donor: int
    figures: tuple[str, ...]
    only_if_incomplete: bool = False


# The two postal codes with known missing values, and the neighbours used as donors.
FULL_ROW_IMPUTATION_RULE = DonorImputationRule(
    28907, 28903, CENSUS_VALUE_COLUMNS, only_if_incomplete=True
)
MARITAL_IMPUTATION_RULE = DonorImputationRule(28524, 28522, MARITAL_SHARE_COLUMNS)


def read_census_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the census sheet as CSV with a header and quoted fields."""
    return spark.read.csv(
        path,
        TABLE_SCHEMAS["census"],
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
    )


def clean_census(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by postal code, keeping the first row, and parse numbers (null if invalid)."""
    column_exprs = {name: parse_number(name) for name in CENSUS_TEXT_COLUMNS}
    column_exprs[INCOME] = parse_number(f"replace({INCOME}, ',', '')")
    column_exprs |= {name: finite_or_null(name) for name in MARITAL_SHARE_COLUMNS}
    first_row = F.min_by(F.struct("row_no", *CENSUS_VALUE_COLUMNS), "row_no").alias(
        "first"
    )
    return (
        raw_df.filter("codigo_postal IS NOT NULL")
        .groupBy("codigo_postal")
        .agg(first_row, F.count("*").alias("sheet_rows"))
        .select("codigo_postal", "first.*", "sheet_rows")
        .transform(with_expressions, column_exprs)
        .withColumn(
            "complete",
            F.expr(
                " AND ".join(f"{name} IS NOT NULL" for name in CENSUS_VALUE_COLUMNS)
            ),
        )
    )


def impute_from_donors(
    df: DataFrame,
    census: DataFrame,
    rules: tuple[DonorImputationRule, ...] = (
        FULL_ROW_IMPUTATION_RULE,
        MARITAL_IMPUTATION_RULE,
    ),
) -> DataFrame:
    """Impute values from the cleaned census, recording the source postal code in `donor`."""
    is_donor = F.col("codigo_postal").isin([rule.donor for rule in rules])
    donors = {row.codigo_postal: row for row in census.filter(is_donor).collect()}
    df = df.withColumn("donor", F.lit(None).cast("bigint"))
    for rule in (rule for rule in rules if rule.donor in donors):
        condition = f"codigo_postal = {rule.target}"
        if rule.only_if_incomplete:
            condition += (
                f" AND ({' OR '.join(f'{name} IS NULL' for name in rule.figures)})"
            )
        donor_values = {name: double(donors[rule.donor][name]) for name in rule.figures}
        donor_values["donor"] = f"{rule.donor}L"
        df = with_expressions(
            df,
            {
                name: f"if({condition}, {value}, {name})"
                for name, value in donor_values.items()
            },
        )
    return df

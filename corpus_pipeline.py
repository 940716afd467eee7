"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and
read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.llm.jaccard import JaccardJoin
from landloom.llm.mixing import apply_mix, plan_mix
from landloom.llm.pii import fit_span_classifier, redact_personal_data
from landloom.llm.quality import filter_by_policy
from landloom.llm.queries import pack_with_checksums, read_table, source_weights
from landloom.storage import ScratchTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the current quality policy.

    Null, empty and very short texts are dropped. Long texts are not truncated, and a text exactly
    at a threshold passes. Duplicate rows are evaluated independently. Other columns pass through
    unchanged, including nulls.
    """
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Ties on id are broken by the smallest text. Null and empty texts never match other texts, long
    texts are compared in full, and all rows with a null id are kept.
    """
    return JaccardJoin().deduplicate(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with redaction markers and recompute `n_chars`.

    All rows are kept, including duplicates and rows with a null id. Null texts stay null, with a
    null `n_chars`, and empty texts stay empty. Long texts are scanned in full, and overlapping
    spans are merged into one marker.
    """
    redacted = redact_personal_data(docs, fit_span_classifier(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row 0 to 3 times with its original id.

    A null source is treated as its own source. Null and empty texts have zero weight, and long
    texts are never split. Duplicate rows count separately. Ties are broken by hash, so the result
    is deterministic.
    """
    return apply_mix(docs, plan_mix(docs, source_weights))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including duplicates, into 4096-token sequences.

    A null or empty text yields only the end token, and only texts longer than one sequence are
    split. Chunks of equal length are packed in table order. Null ids are preserved; other columns
    are dropped.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the input directory.

    Every stage except the last preserves all columns, regardless of their names. Empty input
    produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))

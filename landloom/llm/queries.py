"""Queries that run each corpus operator on an input folder's tables with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.llm import quality
from landloom.llm.jaccard import JaccardJoin
from landloom.llm.language import fit_language_filters, identify_languages
from landloom.llm.mixing import plan_mix
from landloom.llm.neighbours import nearest_neighbours
from landloom.llm.packing import pack_pieces
from landloom.llm.pii import find_personal_data, fit_span_classifier
from landloom.llm.substrings import remove_duplicate_substrings
from landloom.llm.text import split_words
from landloom.llm.tokens import tokenize_and_split
from landloom.llm.toxicity import fit_toxicity_model, score_toxicity
from landloom.llm.url_filter import (
    BLOCKED_HOST_RULES,
    Rule,
    apply_url_rules,
    create_rules_df,
)
from landloom.storage import Folder, materialize_columns

TOXICITY_THRESHOLD = 0.3
SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from an input folder."""
    return spark.read.parquet(Folder(spark, folder).path_of(f"{name}.parquet"))


def source_weights(sources: list[str | None]) -> list[float]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return list(islice(cycle([5.0, 2.0, 1.0]), len(sources)))


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences, replacing each piece's ids with a checksum."""
    pieces = tokenize_and_split(documents)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _is_holdout() -> Column:
    """Flag the 25% holdout split, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents and assign each piece a position in a training sequence."""
    return pack_with_checksums(read_table(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with reweighted sources and at most three copies per document."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), source_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score all documents."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~_is_holdout())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", _is_holdout(), "score", predicted
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the blocked host patterns."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, create_rules_df(spark, SITE_RULES + BLOCKED_HOST_RULES)
    )
    site_rule = "if(priority >= 0, rule, NULL) AS rule"
    return verdicts.selectExpr("page_id", "host", "path", site_rule, "verdict")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a checksum of those marked `certain`."""
    documents = read_table(spark, sf_dir, "documents")
    detections = find_personal_data(documents, fit_span_classifier(documents))

    def serialize_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detections.selectExpr(
        "*", "filter(spans, s -> s.certain) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return JaccardJoin().components(read_table(spark, sf_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated 35-word substrings and return a checksum of the remaining words."""
    cleaned = remove_duplicate_substrings(read_table(spark, sf_dir, "documents"))
    checksum = F.sha2(F.concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", checksum)


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict every document's language."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(~_is_holdout()))
    )
    return predictions.select("doc_id", _is_holdout(), "lang_pred", "score")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the quality metrics and evaluate them against the base and current policies."""
    metrics = materialize_columns(
        quality.compute_quality_metrics(read_table(spark, sf_dir, "documents"))
    )
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failed_rules"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(metrics).select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )

"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash
functions and are bit-sliced: each index stores one bit per language. ANDing the entries at an
n-gram's indices therefore gives a bitmask of the languages that contain it. A text is assigned the
language with the highest match rate after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.llm.text import iter_chunks, concat_utf8, map_batches, map_texts
from landloom.storage import ScratchTables, collect_bounded, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512
BLOOM_INDEX_BITS = 19
# Odd multipliers, one per Bloom filter hash function.
HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_SPACE = ord(" ")
_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte 3-grams, then the 4-grams, of lowercased words, with per-text offsets.

    An n-gram may start or end with a word separator. Its bytes are packed into an integer.
    """
    data, offsets = concat_utf8(pc.utf8_lower(texts))
    data = data.translate(_NON_LETTERS_TO_SPACE) + b"   "
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    for mask, is_start in (0xFFFFFF, in_word[1:-2]), (
        0xFFFFFFFF,
        in_word[1:-2] & in_word[2:-1],
    ):
        starts = np.flatnonzero(is_start)
        yield windows[starts] & np.uint32(mask), np.searchsorted(starts, offsets)


def bloom_indices(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the Bloom filter indices of the encoded n-grams for each hash function."""
    for multiplier in HASH_MULTIPLIERS:
        yield (codes * multiplier) >> np.uint32(32 - BLOOM_INDEX_BITS)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters for `languages`, most frequent first. `masks` packs eight languages per row."""

    languages: list[str]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's filter."""
        fill_ratios = [
            (self.masks[i // 8] >> i % 8 & 1).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(HASH_MULTIPLIERS)


def estimate_match_rates(
    masks: np.ndarray, fp_rates: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Estimate the n-gram match rate per language and text, corrected for false positive bias."""
    hits = np.zeros((len(fp_rates), len(texts)))
    totals = np.zeros(len(texts))
    for codes, offsets in ngrams(texts):
        indices, nonempty = list(bloom_indices(codes)), np.flatnonzero(np.diff(offsets))
        totals += np.diff(offsets)
        for plane, row in enumerate(masks if len(codes) else []):
            matches = np.bitwise_and.reduce([row.take(idx) for idx in indices])
            for bit, counts in enumerate(hits[8 * plane : 8 * plane + 8]):
                counts[nonempty] += np.add.reduceat(
                    matches >> bit & 1, offsets[nonempty], dtype=np.int32
                )
    baseline = fp_rates[:, None]
    match_rates = (hits / np.maximum(totals, 1) - baseline) / np.maximum(
        1 - baseline, 1e-9
    )
    return match_rates.clip(0, 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], language))]):
                for codes, _ in ngrams(chunk["text"]):
                    distinct, counts = np.unique(codes, return_counts=True)
                    yield [
                        pa.repeat(language, len(distinct)),
                        distinct.astype(np.int64),
                        counts,
                    ]


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        lang_idx = batch["place"].to_numpy()
        for indices in bloom_indices(batch["code"].to_numpy().astype(np.uint32)):
            yield [lang_idx // 8, indices.astype(np.int32), 1 << lang_idx % 8]


def fit_language_filters(
    documents: DataFrame, min_frequency: float = 1e-5, min_ratio: float = 0.2
) -> LanguageBloomFilters:
    """Fit one Bloom filter per language on the full `text` of rows with a non-null `lang`.

    An n-gram is added if its relative frequency in the language is at least `min_frequency`. This
    caps each filter at 1 / `min_frequency` entries and prevents saturation. The frequency must also
    be at least `min_ratio` times the n-gram's highest frequency in any language, which filters out
    quoted foreign text and shared boilerplate.
    """
    spark = documents.sparkSession
    labelled_df = documents.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    partial_counts = map_batches(
        labelled_df, _count_ngrams, "lang string, code long, n long"
    )
    with ScratchTables(spark) as scratch:
        counts = scratch.store(
            partial_counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = collect_bounded(totals, MAX_LANGUAGES, "languages")
        totals.sort(key=lambda row: (-row.total, row.lang))
        lang_lookup = [
            row.asDict() | {"place": lang_idx} for lang_idx, row in enumerate(totals)
        ]
        lang_lookup = create_small_dataframe(
            spark, lang_lookup, "lang string, total long, place int"
        )
        selected_ngrams = (
            counts.join(F.broadcast(lang_lookup), "lang")
            .selectExpr("place", "code", "n / total AS share")
            .filter(F.col("share") >= min_frequency)
            .withColumn("largest", F.max("share").over(Window.partitionBy("code")))
            .filter(F.col("share") >= min_ratio * F.col("largest"))
        )
        bits_df = map_batches(
            selected_ngrams, _set_bits, "plane int, cell int, mask int"
        )
        entries = (
            bits_df.groupBy("plane", "cell")
            .agg(F.bit_or("mask").alias("mask"))
            .toArrow()
        )
    masks = np.zeros((-(-len(totals) // 8), 1 << BLOOM_INDEX_BITS), np.uint8)
    masks[entries["plane"].to_numpy(), entries["cell"].to_numpy()] = entries[
        "mask"
    ].to_numpy()
    return LanguageBloomFilters([row.lang for row in totals], masks)


def identify_languages(
    documents: DataFrame, filters: LanguageBloomFilters
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (that language's n-gram match rate) for each row.

    Null texts and texts without letters get `und` with score 0, as do all texts if no language was
    fitted. Texts are never truncated. Ties go to the language with more training text. Each row is
    classified by its text alone, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces an empty result.
    """
    broadcast_masks = documents.sparkSession.sparkContext.broadcast(filters.masks)
    fp_rates = filters.false_positive_rates()
    labels = [*filters.languages, UNDETERMINED]

    def predict_batch(texts: pa.Array) -> list:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores = estimate_match_rates(broadcast_masks.value, fp_rates, texts)
        scores[:, ~has_letter.to_numpy(zero_copy_only=False)] = -1
        scores = np.vstack([scores, np.zeros(len(texts))])
        return [pa.array(labels).take(scores.argmax(axis=0)), scores.max(axis=0)]

    return map_texts(documents, predict_batch, "lang_pred string, score double")

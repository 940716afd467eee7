"""Toxicity scoring based on fuzzy lexicon hits and their context.

The lexicon starts from a few seed terms and is expanded with abusive words learned from labelled
documents, in any language. A Levenshtein automaton over its trie also matches misspellings,
transpositions and obfuscations (leetspeak or repeated letters), unless the labels show that the
word is benign. A context window around each hit determines whether it is quoted, reported or
directed at someone, and a logistic regression model scores each document from its hits.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.jaccard import shingle_sets
from landloom.llm.levenshtein import FuzzyLexicon
from landloom.llm.logistic import fit_logistic, logit, sigmoid
from landloom.llm.skew import bottom_k_sample
from landloom.llm.text import (
    WHITE_SPACE,
    Words,
    iter_chunks,
    map_batches,
    map_texts,
    mix64,
)
from landloom.storage import ScratchTables

# Common English insults, treated as abusive unless the labels indicate otherwise.
SEED_TERMS = frozenset(
    "asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scum scumbag"
    " stupid".split()
)
# Words that direct a term at the reader, in English, German, Spanish and French.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir bist eres tú usted toi tu vous".split()
)
# Words indicating that a following term is mentioned rather than used, in the same languages.
REPORTED_SPEECH_WORDS = frozenset(
    "called insult quote quoted said says slur term word wrote nannte sagte wort"
    " dijo llamó palabra dit mot traité".split()
)
CONTEXT_WORDS = 4
QUOTE_WORDS = 12

# Priors: the expected number of abusive words in a vocabulary, the toxic fraction of documents
# containing such a word, and the probability that a seed or obfuscated term is abusive.
EXPECTED_TERMS = 200
TERM_PRECISION = 0.95
SEED_CONFIDENCE = 0.95
# Words with a lower probability of being abusive are excluded from the trie.
MIN_CONFIDENCE = 0.2
MAX_TERMS = 5_000
MAX_COUNTED_WORDS = 100_000
# MinHashes per document. It is excluded from training if any of them marks it as a duplicate.
NUM_DEDUP_HASHES = 4

# Document features and their prior weights.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "strongest_hit": 3.0,
    "second_hit": 3.0,
    "hit_density": 0.5,
    "addressed_hit": 3.0,
    "quoted_hit": 0.5,
    "log_length": 0.0,
}

# Digits and symbols that substitute for letters (* @ $) are not separators.
_SEPARATORS = WHITE_SPACE + b"!\"#%&'()+,-./:;<=>?[\\]^_`{|}~"
_STRIP_CHARS = "*“”„«»‘’¿¡…"
_QUOTATION = re.compile(r'(?<!\w)"(?=\S)[^"\n]*"|“[^”\n]*”|„[^“\n]*“|«[^»\n]*»')
# Maps common leetspeak digits and symbols back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")


def build_term_matcher(
    terms: Iterable[str], max_edits: int
) -> Callable[[str], dict[str, int]]:
    """Build a function mapping a word to {term: edit distance}; obfuscation counts as one edit."""
    fuzzy_match = FuzzyLexicon(terms, max_edits, swaps=True).matches

    def match_terms(word: str) -> dict[str, int]:
        matches = fuzzy_match(word)
        if matches or not max_edits or word.isdigit() or not _is_obfuscated(word):
            return matches
        normalised = word.translate(_LEETSPEAK_TABLE)
        spellings = (
            _REPEATED_CHARS.sub(replacement, normalised)
            for replacement in (r"\1", r"\1\1")
        )
        return {
            spelling: 1 for spelling in spellings if spelling in fuzzy_match(spelling)
        }

    return match_terms


def _is_obfuscated(word: str) -> bool:
    return not word.isalpha() or bool(_REPEATED_CHARS.search(word))


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms and the statistics used to estimate whether a word is abusive.

    `terms` maps each term in the trie to the confidence its misspellings inherit. `counts` maps
    relevant words to their (toxic, total) document counts. `base_rate` is the toxic fraction of
    documents containing a benign word, and `base_belief` is the prior for an unseen word.
    """

    seeds: frozenset[str]
    most_edits: int
    base_rate: float
    base_belief: float
    terms: dict[str, float] = field(default_factory=dict)
    counts: dict[str, tuple[int, int]] = field(default_factory=dict)

    def evidence(self, toxic, total):
        """Return the log-likelihood ratio of abusive to benign; accepts numbers or columns."""
        toxic_log_ratio = math.log(TERM_PRECISION / self.base_rate)
        clean_log_ratio = math.log((1 - TERM_PRECISION) / (1 - self.base_rate))
        return toxic * toxic_log_ratio + (total - toxic) * clean_log_ratio

    def belief(
        self, word: str, matches: dict[str, int], held_out_label: int | None = None
    ) -> float:
        """Return the posterior probability that a word is abusive.

        Pass a training document's label as `held_out_label` to exclude it from the counts.
        """
        priors = [SEED_CONFIDENCE if word in self.seeds else self.base_belief]
        for term, edits in matches.items():
            # Short terms are one edit from many benign words, so edits cost more unless obfuscated.
            similarity = 1 - (1 if _is_obfuscated(word) else 2.5) * edits / len(term)
            priors.append(
                SEED_CONFIDENCE * similarity * self.terms[term] if edits else 0
            )
        toxic, total = self.counts.get(word, (0, 0))
        if total and held_out_label is not None:
            toxic, total = toxic - held_out_label, total - 1
        return float(sigmoid(logit(max(priors)) + self.evidence(toxic, total)))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the fitted `weights` of the features in `PRIOR_WEIGHTS`."""

    lexicon: Lexicon
    weights: np.ndarray


class Tokens:
    """Lower-cased, trimmed words of a text batch; word n is `vocabulary[codes[n]]`."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, _SEPARATORS)
        raw = self.words.strings().dictionary_encode()
        normalised = pc.utf8_trim(
            pc.utf8_lower(raw.dictionary), _STRIP_CHARS
        ).dictionary_encode()
        self.vocabulary = normalised.dictionary.to_numpy(zero_copy_only=False)
        self.codes = normalised.indices.to_numpy()[raw.indices.to_numpy()]

    def context(self, row: int, position: int) -> tuple[bool, bool]:
        """Return whether a word is quoted or reported, and whether it is directed at someone."""
        words, (row_start, row_end) = self.words, self.words.offsets[row : row + 2]
        left_context = self.vocabulary[
            self.codes[max(position - CONTEXT_WORDS, row_start) : position]
        ]
        right_context = self.vocabulary[
            self.codes[position + 1 : min(position + 1 + CONTEXT_WORDS, row_end)]
        ]
        low = position - QUOTE_WORDS
        high = position + QUOTE_WORDS
        start = words.ends[low] if low >= row_start else words.text_offsets[row]
        stop = words.starts[high] if high < row_end else words.text_offsets[row + 1]
        char_offset = len(words.data[start : words.starts[position]].decode())
        quotations = _QUOTATION.finditer(words.data[start:stop].decode())
        is_quoted = any(
            match.start() <= char_offset < match.end() for match in quotations
        )
        is_addressed = not SECOND_PERSON_WORDS.isdisjoint(
            [*left_context, *right_context]
        )
        return (
            is_quoted
            or not (is_addressed or REPORTED_SPEECH_WORDS.isdisjoint(left_context)),
            is_addressed,
        )


class LexiconScanner:
    """Finds lexicon hits in texts and aggregates them into the features in `PRIOR_WEIGHTS`."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.matches = build_term_matcher(lexicon.terms, lexicon.most_edits)

    def features(self, texts: pa.Array, labels: list[int] | None = None) -> np.ndarray:
        """Return one feature row per text, using leave-one-out counts if `labels` are given."""
        tokens, hits = Tokens(texts), defaultdict(list)
        word_counts = self.lexicon.counts
        match_terms = self.matches
        is_hit = [
            word in word_counts or bool(match_terms(word)) for word in tokens.vocabulary
        ]
        positions = np.flatnonzero(np.array(is_hit, bool)[tokens.codes])
        rows = np.searchsorted(tokens.words.offsets, positions, "right") - 1
        confidences = {}
        for row, position in zip(rows.tolist(), positions.tolist()):
            word, label = tokens.vocabulary[tokens.codes[position]], (
                labels[row] if labels else None
            )
            if (word, label) not in confidences:
                confidences[word, label] = self.lexicon.belief(
                    word, match_terms(word), label
                )
            if confidences[word, label] >= MIN_CONFIDENCE / 2:
                hits[row].append(
                    (confidences[word, label], *tokens.context(row, position))
                )
        lengths = np.diff(tokens.words.offsets).tolist()
        return np.array(
            [
                _compute_hit_features(hits[row], length)
                for row, length in enumerate(lengths)
            ]
        )


def _compute_hit_features(
    hits: list[tuple[float, bool, bool]], num_words: int
) -> list[float]:
    unquoted_confidences = sorted(
        (confidence for confidence, is_quoted, _ in hits if not is_quoted), reverse=True
    )
    highest, second_highest, *_ = [*unquoted_confidences, 0.0, 0.0]
    return [
        1.0,
        highest,
        second_highest,
        math.log1p(100 * sum(unquoted_confidences) / max(num_words, 1)),
        max(
            (
                confidence
                for confidence, is_quoted, is_addressed in hits
                if is_addressed and not is_quoted
            ),
            default=0.0,
        ),
        max(
            (confidence for confidence, is_quoted, _ in hits if is_quoted), default=0.0
        ),
        math.log1p(num_words / 500),
    ]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_samples: int = 30_000,
    seeds: Iterable[str] = SEED_TERMS,
    max_edits: int = 1,
) -> ToxicityModel:
    """Fit a model on the full texts of at most `max_samples` rows of `labels` (doc_id, toxic).

    Rows are sampled by a hash of their id. Labels other than 0 and 1 are ignored, and conflicting
    labels for an id resolve to the higher one. Repeated rows, exact duplicates and near-duplicates
    count once. With no labels, the model falls back to the seeds and prior weights.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bottom_k_sample(
        labels_by_id, labels_by_id.count(), max_samples, F.xxhash64("doc_id")
    )
    with ScratchTables(documents.sparkSession) as scratch:
        texts = documents.select("doc_id", "text")
        sample = scratch.store(
            texts.join(F.broadcast(sampled_labels), "doc_id").distinct()
        )
        sample = sample.join(
            F.broadcast(scratch.store(_get_deduplicated_ids(sample))),
            "doc_id",
            "left_semi",
        )
        partial_counts = map_batches(
            sample, _count_words, "word string, toxic long, total long"
        )
        word_counts = partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "total"))
        )
        scanner = LexiconScanner(
            _fit_lexicon(scratch.store(word_counts), frozenset(seeds), max_edits)
        )

        def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for chunk in iter_chunks(batches):
                features = scanner.features(chunk["text"], chunk["toxic"].to_pylist())
                yield [chunk["doc_id"], chunk["toxic"], list(features)]

        features_df = map_batches(
            sample, extract_features, "doc_id long, toxic int, features array<double>"
        )
        training_data = (
            features_df.orderBy("doc_id", "features").limit(max_samples).toArrow()
        )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    features = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, len(prior))
    )
    return ToxicityModel(
        scanner.lexicon,
        fit_logistic(features, training_data["toxic"].to_numpy(), prior),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability from 0 to 1 that it is toxic.

    A null or empty text is scored like any short text with no hits. Texts are never truncated.
    The score depends only on the text, so duplicate rows and identical texts score the same. Extra
    columns are ignored, and empty input produces an empty result. No shuffle is required.
    """
    scanner = LexiconScanner(model.lexicon)
    weights = model.weights
    return map_texts(
        documents,
        lambda texts: [sigmoid((scanner.features(texts) * weights).sum(axis=1))],
        "score double",
    )


def _get_deduplicated_ids(sample: DataFrame) -> DataFrame:
    """Return one document id per group of near-duplicates.

    Without deduplication, every word in a widely copied toxic document would appear abusive.
    """

    def compute_minhashes(texts: pa.Array) -> list:
        salts = np.arange(NUM_DEDUP_HASHES, dtype=np.uint64)[:, None]
        salted_hashes = (
            mix64(shingles + salts).view(np.int64)
            for shingles in shingle_sets(texts, 5)
        )
        return [
            [
                hashes.min(axis=1, initial=np.iinfo(np.int64).max)
                for hashes in salted_hashes
            ]
        ]

    signatures = map_texts(
        sample, compute_minhashes, "hashes array<long>", ["doc_id", "toxic"]
    )
    buckets = signatures.selectExpr(
        "doc_id", "toxic", "posexplode(hashes) AS (salt, hash)"
    )
    representatives = buckets.groupBy("toxic", "salt", "hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        representatives.groupBy("doc_id")
        .count()
        .filter(f"count >= {NUM_DEDUP_HASHES}")
        .select("doc_id")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        tokens = Tokens(chunk["text"])
        counts = np.zeros((2, len(tokens.vocabulary)), np.int64)
        for label, (start, end) in zip(
            chunk["toxic"].to_pylist(), pairwise(tokens.words.offsets)
        ):
            # NumPy increments repeated indices only once, so this counts document frequency.
            counts[label, tokens.codes[start:end]] += 1
        yield [tokens.vocabulary, counts[1], counts.sum(axis=0)]


def _collect_word_counts(word_counts: DataFrame) -> dict[str, tuple[int, int]]:
    rows = (
        word_counts.orderBy(F.desc("total"), "word").limit(MAX_COUNTED_WORDS).collect()
    )
    return {row.word: (row.toxic, row.total) for row in rows}


def _fit_lexicon(
    word_counts: DataFrame, seeds: frozenset[str], max_edits: int
) -> Lexicon:
    vocab_size, toxic, total = word_counts.selectExpr(
        "count(*)", "sum(toxic)", "sum(total)"
    ).first()
    base_rate = min(((toxic or 0) + 1) / ((total or 0) + 10), TERM_PRECISION - 0.05)
    lexicon = Lexicon(
        seeds, max_edits, base_rate, min(EXPECTED_TERMS / (vocab_size + 1), 0.01)
    )

    # Include words that fall short by one clean document: they must be hits when it is held out.
    min_evidence = float(logit(MIN_CONFIDENCE) - logit(lexicon.base_belief))
    held_out_evidence = lexicon.evidence(
        F.col("toxic"), F.greatest("toxic", F.col("total") - 1)
    )
    candidate_counts = _collect_word_counts(
        word_counts.filter(
            (held_out_evidence >= min_evidence) | F.col("word").isin(sorted(seeds))
        )
    )
    lexicon = replace(lexicon, counts=candidate_counts)
    confidences = {
        word: lexicon.belief(word, {})
        for word in [*sorted(seeds), *candidate_counts]
        if word
    }
    terms = {
        word: confidence
        for word, confidence in Counter(confidences).most_common(MAX_TERMS)
        if confidence >= MIN_CONFIDENCE
    }
    match_terms = build_term_matcher(terms, max_edits)

    def filter_fuzzy_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            is_match = [
                bool(match_terms(word))
                for word in batch["word"].to_numpy(zero_copy_only=False)
            ]
            yield batch.filter(pa.array(is_match, pa.bool_())).columns

    # The more benign words fuzzy-match a term, the more likely an unseen match is also benign.
    neighbour_counts = _collect_word_counts(
        map_batches(word_counts, filter_fuzzy_matches, word_counts.schema)
    )
    benign_words = (
        word
        for word, counts in neighbour_counts.items()
        if lexicon.evidence(*counts) < 0
    )
    benign_match_counts = Counter(
        term for word in benign_words for term in match_terms(word)
    )
    discounted_terms = {
        term: confidence / (1 + benign_match_counts[term])
        for term, confidence in terms.items()
    }
    return replace(
        lexicon, terms=discounted_terms, counts=candidate_counts | neighbour_counts
    )

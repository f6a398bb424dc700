"""Toxicity scoring using logistic regression with counterfactual regularisation.

Abusive texts often mention identity groups, so a standard classifier learns to flag the identity
terms themselves. To counter this, each labelled sentence containing an identity term is paired with
copies that substitute another term, and the squared logit difference is added to the loss
(counterfactual logit pairing: Garg et al., "Counterfactual fairness in text classification through
robustness", 2019).

Features are lowercased words, stems (prefixes shared by inflected forms) and bigrams. Weights are
sparse and can require a minimum feature density, so text length alone does not raise a score.
"""

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_slices,
    mix64,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from tablekit.llm.frames import (
    map_chunks,
    sanitize_text,
    with_text_fields,
    working_tables,
)
from tablekit.llm.sparse_logistic import SparseRows, fit_weights, sigmoid
from tablekit.llm.words import is_letter, split_on_whitespace, split_runs
from tablekit.session import shuffle_partitions

# Identity terms covering sexual orientation, gender, origin, religion, age and disability.
IDENTITY_TERMS = tuple("""
    gay lesbian bisexual queer homosexual heterosexual straight transgender trans nonbinary
    man men woman women male female
    african american arab asian black chinese european hispanic indian japanese latino mexican
    white immigrant immigrants refugee refugees
    atheist buddhist catholic christian christians hindu jew jewish jews muslim muslims sikh
    elderly old teenage young blind deaf disabled
    """.split())
# Each term is also replaced with this word, so mentioning a group scores the same as omitting it.
NEUTRAL_TERM = "someone"

_SWAPS_PER_SENTENCE = 4
_STEM_BYTE_LENGTHS = range(4, 11)
# Each feature has one weight per level: (minimum count, minimum count per million bytes).
_FEATURE_LEVELS = ((1, 0), (1, 500), (1, 2000), (2, 500))
# Flag bit in a feature hash that distinguishes whole words from stems and bigrams.
_WHOLE_WORD = 1
# Minimum likelihood-ratio (G-test) statistic for selecting a feature (p = 0.01).
_MIN_G_STATISTIC = 6.63
# Thresholds for a strongly predictive word: share of toxic texts containing it, and toxicity odds.
_DECISIVE_SHARE, _DECISIVE_ODDS = 0.05, 12


@dataclass(frozen=True)
class ToxicityModel:
    """Selected feature hashes, their per-level weights and the bias (an empty text's logit)."""

    features: pd.Index
    weights: np.ndarray
    bias: float


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_examples`` labelled document ids.

    Ids are sampled by hash, and the limit keeps the labels small enough to broadcast. Label rows
    with nulls are ignored. Texts are deduplicated by label and minimum shingle hash, because
    duplicates would make their rare words look predictive.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    words = pushdown_barrier(F.split(sanitize_text(), " ")).alias("words")
    shingle_hashes = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5))
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("toxic", sanitize_text().alias("text"), words)
        .groupBy("toxic", F.array_min(shingle_hashes))
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_features: int = 2048,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the classifier on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label.

    Spark draws the sample (see :func:`sample_labelled_documents`), selects the ``max_features``
    features most associated with toxicity, and encodes each example and counterfactual with them.
    The resulting small problem is solved on the driver. A ``counterfactual_weight`` of 0 disables
    counterfactual regularisation. With no labels every text scores 0.5; with a single class, every
    text scores the smoothed toxic rate.
    """
    terms = tuple(term.lower() for term in identity_terms)
    with working_tables(documents, "toxicity-model") as store:
        sample = sample_labelled_documents(documents, labels, max_examples)
        examples = store(sample.repartition(shuffle_partitions(documents.sparkSession)))
        class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
        if len(class_counts) < 2:
            bias = float(np.log((class_counts[True] + 1) / (class_counts[False] + 1)))
            return ToxicityModel(pd.Index([], np.int64), np.zeros(0), bias)
        features, prior = _select_features(examples, class_counts, max_features)
        training_rows = _collect_row_counts(
            map_chunks(
                examples, _encode_examples, "features binary, toxic boolean", features
            )
        )
        deltas = _collect_row_counts(
            map_chunks(
                examples,
                _compute_counterfactual_deltas,
                "features binary",
                (features, terms),
            )
        )
    weights, bias = fit_weights(
        SparseRows.decode(training_rows),
        training_rows["toxic"].to_numpy(),
        SparseRows.decode(deltas),
        counterfactual_weight,
        np.outer(prior, np.arange(len(_FEATURE_LEVELS)) == 0).reshape(-1),
    )
    weights = weights.reshape(len(features), len(_FEATURE_LEVELS))
    nonzero_mask = weights.any(axis=1)
    return ToxicityModel(
        features[nonzero_mask], weights[nonzero_mask].reshape(-1), bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the full ``text`` would be labelled toxic.

    Null or empty text is scored as having no features. Rows are scored independently, with no
    length limit and no shuffle. An existing ``score`` column is overwritten.
    """
    return with_text_fields(documents, _score_chunk, "score double", model)


def generate_counterfactuals(
    text: str, terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, each with one identity term replaced.

    Replacements are sampled with the sentence as the seed, so task retries produce the same pairs.
    """
    term_set = set(terms)
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        parts = re.split(r"([\W\d_]+)", sentence)
        for term in sorted(term_set.intersection(parts)):
            replacements = random.Random(sentence).sample(
                terms, min(_SWAPS_PER_SENTENCE, len(terms))
            )
            for replacement in (NEUTRAL_TERM, *replacements):
                if replacement != term:
                    yield sentence, "".join(
                        replacement if part == term else part for part in parts
                    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, stem and bigram separated by a single space."""
    data, byte_offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    words = split_runs(data, byte_offsets, is_letter(data))
    rows = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()
    space_separated = (words.starts[1:] == words.ends[:-1] + 1) & (
        data[words.ends[:-1]] == ord(" ")
    )
    bigram_starts = np.flatnonzero(space_separated & (rows[1:] == rows[:-1]))
    feature_rows = [rows, rows[bigram_starts]]
    features = [mix64(hashes[bigram_starts]) ^ hashes[bigram_starts + 1]]
    for stem_length in _STEM_BYTE_LENGTHS:
        long_words = np.flatnonzero(words.ends - words.starts >= stem_length)
        feature_rows.append(rows[long_words])
        features.append(
            hash_slices(
                data, words.starts[long_words], np.full(len(long_words), stem_length)
            )
        )
    tagged_hashes = [hashes | _WHOLE_WORD, *(part & ~_WHOLE_WORD for part in features)]
    return np.concatenate(feature_rows), np.concatenate(tagged_hashes)


def _count_feature_occurrences(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature index, count) for the ``features`` found, sorted by row and feature."""
    rows, hashes = _extract_features(texts)
    feature_indices = features.get_indexer(hashes)
    matched = np.flatnonzero(feature_indices >= 0)
    keys, counts = np.unique(
        rows[matched] << 32 | feature_indices[matched], return_counts=True
    )
    return keys >> 32, keys.astype(np.int32), counts


def _get_active_columns(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's active columns as a ragged array, one per feature and level reached."""
    rows, feature_indices, counts = _count_feature_occurrences(texts, features)
    per_million = counts * 1e6 / pc.binary_length(texts).to_numpy()[rows]
    level_masks = [
        (counts >= min_count) & (per_million >= min_rate)
        for min_count, min_rate in _FEATURE_LEVELS
    ]
    entries, levels = np.nonzero(np.column_stack(level_masks))
    columns = (feature_indices[entries] * len(_FEATURE_LEVELS) + levels).astype(
        np.int32
    )
    return columns, np.searchsorted(rows[entries], np.arange(len(texts) + 1))


def _count_features_by_label(chunk: pa.RecordBatch, _: None) -> dict:
    rows, hashes = _extract_features(chunk["text"])
    feature_indices, distinct_hashes = pd.factorize(hashes)
    keys = np.sort(feature_indices << 32 | rows)
    keys = keys[run_offsets(keys)[:-1]]
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[keys & 0xFFFFFFFF]
    return {
        "feature": distinct_hashes,
        "toxic": np.bincount(keys[is_toxic] >> 32, minlength=len(distinct_hashes)),
        "clean": np.bincount(keys[~is_toxic] >> 32, minlength=len(distinct_hashes)),
    }


def _select_features(
    examples: DataFrame, class_counts: Counter, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the features most associated with toxic texts by G-test, and their prior weights.

    Insults tend to co-occur, so a few can explain all examples and a sparse fit would drop the
    rest. Words that are strongly predictive alone get their log-likelihood ratio as a prior.
    """

    def entropy(count_a: Column, count_b: Column) -> Column:
        counts = (count_a + count_b, count_a, count_b)
        total_term, *class_terms = (
            count * F.log(F.greatest(count, F.lit(1))) for count in counts
        )
        return total_term - sum(class_terms)

    toxic, clean, total_toxic, total_clean = (
        *map(F.col, ("toxic", "clean")),
        class_counts[True],
        class_counts[False],
    )
    g_statistic = 2 * (
        entropy(F.lit(total_toxic), F.lit(total_clean))
        - entropy(toxic, clean)
        - entropy(total_toxic - toxic, total_clean - clean)
    )
    top_features = (
        map_chunks(
            examples, _count_features_by_label, "feature bigint, toxic int, clean int"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(
            (toxic * total_clean > clean * total_toxic)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        .orderBy(
            g_statistic.desc(),
            F.col("feature").bitwiseAND(_WHOLE_WORD).desc(),
            "feature",
        )
        .limit(max_features)
    )
    features, toxic_counts, clean_counts = (
        np.array(top_features.collect(), np.int64).reshape(-1, 3).T
    )
    odds = (toxic_counts + 0.5) / (clean_counts + 0.5)
    is_predictive = (odds >= _DECISIVE_ODDS) & (
        toxic_counts >= _DECISIVE_SHARE * total_toxic
    )
    prior = (
        (features & _WHOLE_WORD)
        * is_predictive
        * np.log(odds * total_clean / total_toxic)
    )
    return pd.Index(features), prior


def _collect_row_counts(df: DataFrame) -> pa.Table:
    """Collect the bounded sample's distinct rows and their counts in a deterministic order."""
    counts = df.groupBy(*df.columns).count().toArrow()
    return counts.sort_by([(name, "ascending") for name in df.columns])


def _encode_examples(chunk: pa.RecordBatch, features: pd.Index) -> dict:
    return {
        "toxic": chunk["toxic"],
        "features": to_binary_array(*_get_active_columns(chunk["text"], features)),
    }


def _compute_counterfactual_deltas(
    chunk: pa.RecordBatch, setting: tuple[pd.Index, Sequence[str]]
) -> dict:
    """Return the feature columns each substitution adds or removes, with removals as ``~index``."""
    features, terms = setting
    term_hashes = (
        split_on_whitespace(pa.array(terms, pa.string())).hashes() | _WHOLE_WORD
    )
    rows_with_terms, *_ = _count_feature_occurrences(
        chunk["text"], pd.Index(np.unique(term_hashes))
    )
    texts = chunk["text"].take(np.unique(rows_with_terms)).to_pylist()
    sentences = [
        sentence
        for text in texts
        for pair in generate_counterfactuals(text, terms)
        for sentence in pair
    ]
    sentence_indices, feature_indices, _ = _count_feature_occurrences(
        pa.array(sentences, pa.string()), features
    )
    # A sentence can push a feature to any level in the full text, so penalise all levels.
    columns = feature_indices[:, None] * len(_FEATURE_LEVELS) + np.arange(
        len(_FEATURE_LEVELS), dtype=np.int32
    )
    sentence_columns = np.split(
        columns, np.searchsorted(sentence_indices, np.arange(1, len(sentences)))
    )
    deltas = (
        np.append(np.setdiff1d(swapped, original), ~np.setdiff1d(original, swapped))
        for original, swapped in zip(sentence_columns[::2], sentence_columns[1::2])
    )
    return {
        "features": pa.array(
            [delta.tobytes() for delta in deltas if len(delta)], pa.binary()
        )
    }


def _score_chunk(chunk: pa.RecordBatch, model: ToxicityModel) -> dict:
    columns, offsets = _get_active_columns(chunk["text"], model.features)
    return {"score": sigmoid(row_sums(model.weights[columns], offsets) + model.bias)}

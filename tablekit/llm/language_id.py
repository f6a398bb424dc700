"""Language identification using unigram models marginalized over segmentations.

Each language assigns a probability to every piece in a fixed public vocabulary. A word's likelihood
is the product of its piece probabilities, summed over all segmentations, which the forward
algorithm computes in one pass. The probabilities are fitted by expectation maximization (EM); see
Kudo, "Subword regularization", 2018.

Words are lowercased runs of letters, each prefixed with a space. Pieces never span words, so a
text's likelihood is the product of its word likelihoods, and each distinct word is scored only once
per chunk.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablekit.llm.arrays import (
    slice_by_size,
    get_bytes_and_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from tablekit.llm.frames import (
    map_chunks,
    unnest_row,
    sanitize_text,
    with_text_fields,
    working_tables,
)
from tablekit.llm.inputs import get_piece_scores
from tablekit.llm.words import Words, is_letter, split_runs

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Longer runs of letters are split into multiple words to bound the steps in a forward pass.
_MAX_WORD_BYTES = 255
_SMOOTHING = 0.05
_CHUNK_BYTES = 4 << 20
_CELLS_PER_PASS = 1 << 17


class _LatticeEdges(NamedTuple):
    """Same-length pieces ending at one position, and their shares of its forward probability."""

    length: int
    words: np.ndarray
    nodes: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A byte trie of the vocabulary, with one column of piece probabilities per language.

    ``probabilities`` has one row per trie node, with zeros where no piece ends. An extra final
    column holds the uniform background model that serves as the baseline for all languages.
    """

    languages: tuple[str, ...]
    trie: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def uniform(
        cls, languages: Iterable[str], pieces: Iterable[str]
    ) -> "LanguageModel":
        """Build an untrained model over all single bytes and the pieces that can occur in words."""
        languages = tuple(languages)
        vocab = {bytes([byte]) for byte in range(256)} | set(
            _filter_word_pieces(list(pieces))
        )
        prefixes = sorted(
            {piece[:size] for piece in vocab for size in range(len(piece) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        trie = np.zeros((len(node_ids), 256), np.min_scalar_type(len(node_ids)))
        for prefix in prefixes[1:]:
            trie[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        probabilities = np.zeros((len(node_ids), len(languages) + 1))
        probabilities[[node_ids[piece] for piece in vocab]] = 1 / len(vocab)
        return cls(languages, trie, probabilities)

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's marginal log-likelihood under every language and the background."""
        result = np.zeros((len(words), self.probabilities.shape[1]))
        for word_indices, byte_columns in _iter_position_batches(
            words, _CELLS_PER_PASS // result.shape[1]
        ):
            log_probs = np.zeros((len(word_indices), result.shape[1]))
            for scale, _ in self._forward(byte_columns, self.probabilities):
                log_probs[: len(scale)] += np.log(scale)
            result[word_indices] = log_probs
        return result

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, language_id: int
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations of ``words``."""
        expected = np.zeros(len(self.trie))
        for word_indices, byte_columns in _iter_position_batches(
            words, _CELLS_PER_PASS
        ):
            steps = list(
                self._forward(byte_columns, self.probabilities[:, [language_id]])
            )
            # Backward pass: ``mass[j]`` sums the weight of paths with a boundary before byte j.
            mass = [np.zeros(len(word_indices))] + [
                np.zeros(len(col)) for col in byte_columns
            ]
            num_longer = 0
            for end, (scale, all_edges) in reversed(list(enumerate(steps, 1))):
                mass[end][num_longer:] = counts[word_indices[num_longer : len(scale)]]
                num_longer = len(scale)
                scaled_mass = mass[end] / scale[:, 0]
                for edges in all_edges:
                    edge_counts = scaled_mass[edges.words] * edges.shares[:, 0]
                    np.add.at(expected, edges.nodes, edge_counts)
                    mass[end - edges.length][edges.words] += edge_counts
        return expected

    def _forward(
        self, byte_columns: list[np.ndarray], probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[_LatticeEdges]]]:
        """Run the scaled forward algorithm, yielding scale factors and lattice edges for each byte.

        A scale factor is the ratio of a word's forward probability to that at the previous byte.
        Each active trie match stores the forward probability at its start divided by the current
        one, which prevents underflow regardless of word length.
        """
        children = self.trie.reshape(-1)
        active_matches = []
        for column in byte_columns:
            first_nodes = self.trie[0].take(column).astype(np.intp)
            byte_probs = probabilities.take(first_nodes, axis=0)
            scale, all_words = byte_probs.copy(), np.arange(len(column))
            edges = [_LatticeEdges(1, all_words, first_nodes, byte_probs)]
            matches = [(1, all_words, first_nodes, 1.0)]
            for length, words, nodes, ratios in active_matches:
                num_active = np.searchsorted(words, len(column))
                nodes = children.take(
                    nodes[:num_active] * 256 + column.take(words[:num_active])
                )
                matched = np.flatnonzero(nodes)
                if len(matched):
                    words, nodes = words.take(matched), nodes.take(matched).astype(
                        np.intp
                    )
                    ratios = ratios.take(matched, axis=0)
                    edge_weights = probabilities.take(nodes, axis=0) * ratios
                    scale[words] = scale.take(words, axis=0) + edge_weights
                    edges.append(_LatticeEdges(length + 1, words, nodes, edge_weights))
                    matches.append((length + 1, words, nodes, ratios))
            yield scale, edges
            active_matches = [
                (length, words, nodes, ratios / scale.take(words, axis=0))
                for length, words, nodes, ratios in matches
            ]


def fit_language_model(
    training_data: DataFrame,
    vocabulary_path: str,
    texts_per_language: int | None = 1000,
    iterations: int = 2,
) -> LanguageModel:
    """Fit piece probabilities on the ``text`` and ``lang`` columns of ``training_data``.

    ``vocabulary_path`` points to a SentencePiece model; only its pieces are used. Languages with
    more than ``texts_per_language`` rows are downsampled to about that many by text hash; pass None
    to use all rows. Rows with a null language or no letters are ignored, and rows are not
    deduplicated. Empty input produces a model with no languages. The model size is bounded by the
    vocabulary and ``MAX_LANGUAGES``; exceeding that limit raises ``ValueError``.
    """
    rows = training_data.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    rows = rows.filter(F.col("lang").isNotNull() & _has_letter())
    lang_counts = dict(
        sorted(rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the rows have more than {MAX_LANGUAGES} languages")
    model = LanguageModel.uniform(
        lang_counts, get_piece_scores(SentencePieceProcessor(vocabulary_path))
    )
    if not lang_counts:
        return model
    language_id = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    if texts_per_language is not None:
        row_count = F.get(F.lit(list(lang_counts.values())), language_id)
        rows = rows.filter(F.pmod(F.xxhash64("text"), row_count) < texts_per_language)
    chunk_counts = map_chunks(
        rows.select(language_id.alias("language"), "text"),
        _count_words,
        "language int, word binary, n bigint",
        chunk_bytes=_CHUNK_BYTES,
    )
    with working_tables(training_data, "language-model") as store:
        word_counts = store(
            chunk_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = _run_em_iteration(model, word_counts)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred``, the most likely language of the full ``text``, and its ``score``.

    The score is that language's posterior probability over all languages and the background model,
    so text in an unknown script scores near 0. Ties are broken by language name. Texts that are
    null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Rows are classified independently, without a shuffle. Existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    scored = with_text_fields(
        documents,
        _classify_chunk,
        "lang_pred string, score double",
        model,
        chunk_bytes=_CHUNK_BYTES,
    )
    return scored.withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("score")).otherwise(0.0),
        }
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` with a score of at least ``min_score``.

    Columns are unchanged. ``languages`` defaults to all of the model's languages. A model with no
    languages cannot classify, so it filters out only texts that contain no letters.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    scored = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return unnest_row(scored.filter(is_allowed & (F.col("score") >= min_score)))


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _filter_word_pieces(pieces: list[str]) -> Iterator[bytes]:
    """Yield the pieces that consist of lowercase letters with an optional leading space."""
    data, offsets = get_bytes_and_offsets(
        pa.array([piece.removeprefix(" ") for piece in pieces], pa.string())
    )
    for piece, non_letter_count in zip(pieces, row_sums(~is_letter(data), offsets)):
        if not non_letter_count and piece == piece.lower():
            yield piece.encode()


def _split_alphabetic_words(texts: pa.Array) -> Words:
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    letter_mask = is_letter(data)
    words = split_runs(data, offsets, letter_mask)
    long_words = np.flatnonzero(words.ends - words.starts > _MAX_WORD_BYTES)
    if not len(long_words):
        return words
    num_splits = (words.ends[long_words] - words.starts[long_words]) // _MAX_WORD_BYTES
    split_offsets = _MAX_WORD_BYTES * concat_ranges(
        np.ones_like(long_words), num_splits
    )
    return split_runs(
        data,
        offsets,
        letter_mask,
        np.repeat(words.starts[long_words], num_splits) + split_offsets,
    )


def _iter_position_batches(
    words: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield batches of word indices, longest words first, with one byte array per position.

    The first array holds the leading space of each word.
    """
    data, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets).astype(np.int16)
    order = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(order), batch_size):
        indices = order[batch_start : batch_start + batch_size]
        starts, spaces = offsets[indices], np.full(len(indices), ord(" "), np.uint8)
        active_counts = np.searchsorted(
            -lengths[indices], -np.arange(lengths[indices[0]])
        )
        yield indices, [
            spaces,
            *(data[pos:].take(starts[:n]) for pos, n in enumerate(active_counts)),
        ]


def _count_words(chunk: pa.RecordBatch, _: None) -> dict:
    words = _split_alphabetic_words(chunk["text"])
    unique_words, inverse_indices = words.distinct()
    word_languages = chunk["language"].to_numpy()[offsets_to_row_indices(words.offsets)]
    pair_keys = inverse_indices.astype(np.int64) * MAX_LANGUAGES + word_languages
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    word_ids, language_ids = np.divmod(pair_keys, MAX_LANGUAGES)
    return {"language": language_ids, "word": unique_words.take(word_ids), "n": counts}


def _expectation_step(chunk: pa.RecordBatch, model: LanguageModel) -> dict:
    expected = np.zeros((len(model.trie), len(model.languages)))
    for language in pc.unique(chunk["language"]).to_pylist():
        rows = chunk.filter(pc.equal(chunk["language"], language))
        expected[:, language] = model.expected_counts(
            rows["word"], rows["n"].to_numpy(), language
        )
    node, language = np.nonzero(expected)
    return {"node": node, "language": language, "uses": expected[node, language]}


def _run_em_iteration(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. The data collected to the driver is bounded by the model size."""
    schema = "node int, language int, uses double"
    partial_counts = map_chunks(
        word_counts, _expectation_step, schema, model, sized_by="word"
    )
    totals = partial_counts.groupBy("node", "language").agg(F.sum("uses")).toArrow()
    node, language, expected_counts = (column.to_numpy() for column in totals.columns)
    counts = np.where(model.probabilities > 0, _SMOOTHING, 0.0)
    counts[node, language] += expected_counts
    return replace(model, probabilities=counts / counts.sum(axis=0))


def _classify_chunk(chunk: pa.RecordBatch, model: LanguageModel) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(chunk), "score": np.zeros(len(chunk))}
    words = _split_alphabetic_words(chunk["text"])
    unique_words, inverse_indices = words.distinct()
    word_log_probs = model.log_likelihoods(unique_words)
    text_log_probs = np.zeros((len(chunk), word_log_probs.shape[1]))
    for text_slice in slice_by_size(
        words.counts, _CELLS_PER_PASS // word_log_probs.shape[1]
    ):
        offsets = words.offsets[text_slice.start : text_slice.stop + 1]
        log_probs = word_log_probs.take(
            inverse_indices[offsets[0] : offsets[-1]], axis=0
        )
        text_log_probs[text_slice] = row_sums(log_probs, offsets - offsets[0])
    weights = np.exp(text_log_probs - text_log_probs.max(axis=1, keepdims=True))
    predictions = text_log_probs[:, :-1].argmax(axis=1)
    return {
        "lang_pred": pa.array(model.languages).take(predictions),
        "score": weights[np.arange(len(chunk)), predictions] / weights.sum(axis=1),
    }

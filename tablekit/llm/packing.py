"""Packing of related documents into training sequences using BM25 retrieval.

Documents are partitioned into bounded-size shards by their MinHash token, so documents with similar
vocabulary tend to be co-located. Each shard builds its own inverted index, using corpus-wide
document frequencies and mean document length. A seed document is used as a query, and its
top-scoring unused neighbours greedily fill its sequence. A document that overflows a sequence is
split and seeds the next one, so only the last sequence of a shard needs padding (based on
Staniszewski et al., "Structured packing in LLM training improves long context utilization", 2023).

Token ids serve as BM25 terms, so the size of the statistics is bounded by the vocabulary size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from tablekit.llm.frames import (
    BATCH_SETTINGS,
    broadcast,
    select_key_and_text,
    map_chunks,
    map_groups,
)
from tablekit.llm.tokenizing import ChunkTokenizer
from tablekit.session import default_settings, shuffle_partitions
from tablekit.storage import materialize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

_QUERY_TERMS = 32


@dataclass(frozen=True)
class CorpusStatistics:
    """The inverse document frequency of each token id and the mean document length in tokens."""

    idf: np.ndarray
    mean_length: float


class ShardIndex:
    """A BM25 inverted index for one shard, built from a ragged array of token ids."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ):
        self._size = len(offsets) - 1
        doc_indices, terms, tf = _term_counts(ids, offsets)
        length_norm = K1 * (1 - B + B * np.diff(offsets) / statistics.mean_length)
        weights = (
            statistics.idf[terms] * tf * (K1 + 1) / (tf + length_norm[doc_indices])
        )
        self._terms, self._weights = terms, weights
        self._term_offsets = np.searchsorted(doc_indices, np.arange(self._size + 1))
        term_order = np.argsort(terms, kind="stable")
        self._postings = doc_indices[term_order]
        self._posting_weights = weights[term_order]
        self._posting_counts = np.bincount(terms)
        self._posting_starts = lengths_to_offsets(self._posting_counts)

    def scores(self, seed: int) -> np.ndarray:
        """Score all documents against the highest-weighted terms of document ``seed``."""
        seed_slice = slice(self._term_offsets[seed], self._term_offsets[seed + 1])
        terms = self._terms[seed_slice][
            np.argsort(-self._weights[seed_slice], kind="stable")[:_QUERY_TERMS]
        ]
        hits = concat_ranges(self._posting_starts[terms], self._posting_counts[terms])
        return np.bincount(
            self._postings[hits], self._posting_weights[hits], self._size
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = 2048,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``sequence_tokens``.

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``, so null
    or empty text yields only ``end_id``. Every token belongs to exactly one piece. Each piece has
    a ``doc_id``; a ``start`` and ``length`` within the document's ``doc_tokens``; its ``ids`` as
    little-endian 32-bit integers; a ``sequence_id``; and an ``offset`` in that sequence, whose
    pieces are contiguous from 0. Sequence ids are unique but not consecutive.

    Duplicate rows and null ids are packed like any other row, and other columns are ignored.
    Retrieval ties go to the lower ``doc_id``, so the result is independent of input partitioning.
    A task holds one shard in memory: about ``shard_tokens`` tokens, or one document if longer.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer = ChunkTokenizer(tokenizer_path)
    vocab_size = max(tokenizer.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    # The topic is the lowest-hash token id (MinHash), which is as likely to be shared as any other.
    ids_by_hash = np.argsort(mix64(np.arange(1, vocab_size + 1)))
    ids_by_hash = np.append(ids_by_hash[ids_by_hash != end_id], end_id)
    encoded = map_chunks(
        select_key_and_text(documents).drop("version"),
        _tokenize,
        "doc_id bigint, ids binary, doc_tokens bigint, topic int, spread double",
        (tokenizer, end_id, ids_by_hash, np.argsort(ids_by_hash).astype(id_type)),
    )
    with default_settings(documents.sparkSession, BATCH_SETTINGS):
        tokenized = materialize(encoded)
    topic_stats = tokenized.groupBy("topic").agg(
        F.sum("doc_tokens").alias("tokens"), F.count("*")
    )
    topic_stats = topic_stats.toArrow().sort_by("topic")
    topics, token_counts, doc_counts = (
        column.to_numpy() for column in topic_stats.columns
    )
    statistics = _compute_corpus_statistics(
        tokenized, id_type, vocab_size, doc_counts.sum(), token_counts.sum()
    )
    broadcast_stats = broadcast(documents, statistics)

    # Range-partition topics by cumulative token count, so a large topic spans multiple shards.
    # There is at most one topic per token id, which bounds the broadcast size.
    topic_ranges = pa.table(
        {
            "topic": topics,
            "before": lengths_to_offsets(token_counts)[:-1],
            "tokens": token_counts,
        }
    )
    position = F.col("before") + F.col("spread") * F.col("tokens")
    joined = tokenized.join(
        F.broadcast(documents.sparkSession.createDataFrame(topic_ranges)), "topic"
    )
    sharded = joined.select(
        (position / shard_tokens).cast("int").alias("shard"), "doc_id", "ids"
    )
    return map_groups(
        sharded.repartitionById(shuffle_partitions(documents.sparkSession), "shard"),
        ["shard"],
        lambda shard: _pack_shard(
            shard, id_type, broadcast_stats.value, sequence_tokens
        ),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids`` (same encoding).

    A sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_tokens = F.sum("length").alias("n_tokens")
    sequences = pieces.groupBy("sequence_id").agg(n_tokens, concatenated.alias("ids"))
    padded = F.rpad("ids", 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def retrieval_order(
    index: ShardIndex, lengths: list[int], sequence_tokens: int
) -> list[int]:
    """Return the order in which to pack a shard's documents into consecutive sequences."""
    # Additive score mask that excludes documents that are already packed.
    used_mask = np.zeros(len(lengths))
    order, offset, scores = [], 0, None
    while len(order) < len(lengths):
        if offset == 0:
            next_doc, scores = int(used_mask.argmax()), None
        else:
            if scores is None:
                scores = index.scores(order[-1]) + used_mask
            next_doc = int(scores.argmax())
            scores[next_doc] = -np.inf
        order.append(next_doc)
        used_mask[next_doc] = -np.inf
        n_completed, offset = divmod(offset + lengths[next_doc], sequence_tokens)
        if n_completed:
            scores = None
    return order


def _tokenize(
    chunk: pa.RecordBatch, setting: tuple[ChunkTokenizer, int, np.ndarray, np.ndarray]
) -> dict:
    tokenizer, end_id, ids_by_hash, hash_ranks = setting
    ids, offsets = tokenizer.encode(chunk["text"])
    ids = np.insert(ids.astype(hash_ranks.dtype), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    fingerprints = mix64(chunk["doc_id"].fill_null(0).to_numpy()) + row_sums(
        ids, offsets
    )
    return {
        "doc_id": chunk["doc_id"],
        "ids": to_binary_array(ids, offsets),
        "doc_tokens": np.diff(offsets),
        "topic": ids_by_hash[np.minimum.reduceat(hash_ranks[ids], offsets[:-1])],
        "spread": (mix64(fingerprints) & 0xFFFFFFFF) / (1 << 32),
    }


def _decode_token_ids(
    encoded_ids: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(encoded_ids)
    return data.view(id_type), offsets // id_type.itemsize


def _term_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document index, term, count) arrays for the sorted distinct document-term pairs."""
    id_bits = 8 * ids.itemsize
    doc_indices = np.arange(
        len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << id_bits)
    )
    keys = np.repeat(doc_indices << id_bits, np.diff(offsets)) | ids
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    return (keys >> id_bits).astype(np.intp), keys.astype(ids.dtype), np.diff(runs)


def _document_frequencies(chunk: pa.RecordBatch, id_type: np.dtype) -> dict:
    counts = np.bincount(_term_counts(*_decode_token_ids(chunk["ids"], id_type))[1])
    return {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}


def _compute_corpus_statistics(
    tokenized: DataFrame,
    id_type: np.dtype,
    vocab_size: int,
    documents: int,
    n_tokens: int,
) -> CorpusStatistics:
    ids = tokenized.select("ids")
    schema = "term int, documents bigint"
    partial_counts = map_chunks(
        ids, _document_frequencies, schema, id_type, sized_by="ids"
    )
    with default_settings(tokenized.sparkSession, BATCH_SETTINGS):
        terms, counts = (
            partial_counts.groupBy("term").agg(F.sum("documents")).toArrow().columns
        )
    frequencies = np.zeros(vocab_size)
    frequencies[terms.to_numpy()] = counts.to_numpy()
    idf = np.log1p((documents - frequencies + 0.5) / (frequencies + 0.5))
    return CorpusStatistics(idf, n_tokens / max(documents, 1))


def _pack_shard(
    shard: pa.RecordBatch,
    id_type: np.dtype,
    statistics: CorpusStatistics,
    sequence_tokens: int,
) -> dict:
    """Concatenate the shard's documents in retrieval order and split at sequence boundaries."""
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, offsets = _decode_token_ids(shard["ids"], id_type)
    index = ShardIndex(ids, offsets, statistics)
    shard = shard.take(
        retrieval_order(index, np.diff(offsets).tolist(), sequence_tokens)
    )
    ids, offsets = _decode_token_ids(shard["ids"], id_type)
    boundaries = np.union1d(offsets, np.arange(0, len(ids), sequence_tokens))
    doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    sequence_indices, sequence_offsets = np.divmod(boundaries[:-1], sequence_tokens)
    return {
        "doc_id": shard["doc_id"].take(doc_indices),
        "start": boundaries[:-1] - offsets[doc_indices],
        "length": np.diff(boundaries),
        "ids": to_binary_array(ids.astype("<u4"), boundaries),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "sequence_id": shard["shard"][0].as_py() << 32 | sequence_indices,
        "offset": sequence_offsets,
    }

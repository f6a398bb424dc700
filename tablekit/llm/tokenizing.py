"""Batch tokenization with a word-level cache, so only cache misses reach the tokenizer."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablekit.llm.arrays import (
    get_bytes_and_offsets,
    hash_slices,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tablekit.llm.words import is_ascii_letter, is_letter, is_space, split_runs

# Characters that a punctuation-splitting tokenizer never merges with the preceding letter.
_PUNCTUATION = b".,;:!?#$%&*"
_MAX_CACHE_BYTES = 16 << 20
_TEXTS_PER_CALL = 256
_PROBE_TEXT = " It's  NAÏVE,\tisn't it?!\n\nCafé no.5: a.b 東京; x*** "

RaggedArray = tuple[np.ndarray, np.ndarray]


class _WordCache:
    """Size-limited cache of token ids by word, with no eviction. Lookups copy only the hits."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = _joined([])
        # Sorted word hashes and the cache entry index of each.
        self._hashes = np.zeros(0, np.int64)
        self._entries = np.zeros(0, np.int32)

    def encode(
        self, words: pa.Array, encoder: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of distinct words, passing only cache misses to ``encoder``."""
        data, byte_offsets = get_bytes_and_offsets(words)
        hashes = hash_slices(data, byte_offsets[:-1], np.diff(byte_offsets))
        order = np.argsort(hashes)
        entries = self._find(words.take(order), hashes[order])
        hits = order[entries >= 0]
        misses = order[entries < 0]
        cached = _take_rows(self._ids, self._offsets, entries[entries >= 0])
        new_words = words.take(misses)
        encoded = encoder(new_words)
        self._add(new_words, hashes[misses], encoded)
        return _merge_in_row_order([cached, encoded], hits, misses)

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's entry index or -1, comparing bytes to rule out hash collisions."""
        if not len(self._words):
            return np.full(len(words), -1)
        entries = self._entries.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(
            pc.equal(self._words.take(entries), words).to_numpy(False), entries, -1
        )

    def _add(
        self, words: pa.Array, sorted_hashes: np.ndarray, encoded: RaggedArray
    ) -> None:
        total_bytes = sum(
            part.nbytes for part in (self._words, self._ids, words, encoded[0])
        )
        if not len(words) or total_bytes > _MAX_CACHE_BYTES:
            return
        positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, positions, sorted_hashes)
        self._entries = np.insert(
            self._entries, positions, len(self._words) + np.arange(len(words))
        )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.append(self._offsets, len(self._ids) + encoded[1][1:])
        self._ids = np.append(self._ids, encoded[0])


class ChunkTokenizer:
    """Wrapper for a ``tokenizers`` file; ids match the library's with ``add_special_tokens=False``.

    A probe text detects tokenizers that lowercase, drop whitespace, split on punctuation and use an
    end-of-word suffix. For these, texts are encoded word by word, and each worker caches the first
    words it sees, up to a size limit. All other tokenizers receive the full texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = bool(suffix) and token.endswith(suffix)
        # Lowercasing first could change which added tokens match, or let an accent compose.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_token_patterns = (
            f"(?i:{re.escape(token.content)})" for token in added_tokens
        )
        self._delicate = "|".join([r"[A-Z]\pM", *added_token_patterns])
        self._memory = _WordCache()
        self._by_words = bool(suffix) and np.array_equal(
            self._encode_words(pa.array([_PROBE_TEXT]))[0], self._ask([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as a ragged array."""
        cacheable = self._by_words & ~pc.match_substring_regex(
            texts, self._delicate
        ).to_numpy(False)
        return _encode_by_mask(texts, cacheable, self._encode_words, self._ask_singly)

    def _ask(self, texts: list[str]) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, np.uint32), lengths_to_offsets(np.array(lengths, np.int64))

    def _ask_singly(self, texts: pa.Array) -> RaggedArray:
        return self._ask(texts.to_pylist())

    def _ask_together(self, words: pa.Array) -> RaggedArray:
        """Encode alphabetic words as one string for speed, then split after end-of-word tokens."""
        word_list = words.to_numpy(False).tolist()
        parts = []
        for start in range(0, len(word_list), _TEXTS_PER_CALL):
            batch = word_list[start : start + _TEXTS_PER_CALL]
            ids, _ = self._ask([" ".join(batch)])
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            # Every word has at least one end-of-word token, so equal counts imply exactly one each.
            parts.append(
                (ids, np.append(0, ends))
                if len(ends) == len(batch)
                else self._ask(batch)
            )
        return _joined(parts)

    def _ask_words(self, words: pa.Array) -> RaggedArray:
        data, byte_offsets = get_bytes_and_offsets(words)
        is_alphabetic = row_sums(~is_letter(data), byte_offsets) == 0
        texts = words.cast(pa.large_string())
        return _encode_by_mask(
            texts, is_alphabetic, self._ask_together, self._ask_singly
        )

    def _encode_words(self, texts: pa.Array) -> RaggedArray:
        data, byte_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        before_punct = np.flatnonzero(
            np.isin(np.arange(256), list(_PUNCTUATION))[data[1:]]
        )
        words = split_runs(
            data,
            byte_offsets,
            ~is_space(data),
            before_punct[is_ascii_letter(data[before_punct])] + 1,
        )
        distinct_words, inverse = words.distinct()
        ids, offsets = _take_rows(
            *self._memory.encode(distinct_words, self._ask_words), inverse
        )
        return ids, offsets[words.offsets]


def _joined(parts: list[RaggedArray]) -> RaggedArray:
    ids = [np.zeros(0, np.uint32), *(ids for ids, _ in parts)]
    lengths = [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in parts)]
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _take_rows(ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> RaggedArray:
    starts = offsets[rows]
    lengths = offsets[1:][rows] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def _merge_in_row_order(
    parts: list[RaggedArray], *row_indices: np.ndarray
) -> RaggedArray:
    """Merge ragged arrays, placing each part's rows at the corresponding ``row_indices``."""
    return _take_rows(*_joined(parts), np.argsort(np.concatenate(row_indices)))


def _encode_by_mask(
    texts: pa.Array, mask: np.ndarray, *encoders: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Use the first encoder where ``mask`` is true and the second elsewhere, preserving order."""
    groups = np.flatnonzero(mask), np.flatnonzero(~mask)
    parts = [
        encode(texts.take(rows)) for encode, rows in zip(encoders, groups) if len(rows)
    ]
    return parts[0] if len(parts) == 1 else _merge_in_row_order(parts, *groups)

"""Count byte-pair encoding (BPE) tokens with vectorised merges.

The distinct pre-tokens in a chunk of texts are concatenated into one symbol array. Each round
merges the lowest-ranked pair of every pre-token at once. Pre-tokens with no merges left are counted
and removed from the array. The counts match SentencePiece's, but the library is used only to load
the vocabulary.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tablekit.llm.arrays import (
    slice_by_size,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tablekit.llm.frames import with_text_fields
from tablekit.llm.inputs import SPACE_MARKER, get_piece_scores
from tablekit.llm.words import Words, code_points, split_runs, utf8_lengths

_NO_MERGE = np.iinfo(np.int32).max
# Merging in rounds is quadratic in pre-token length, so longer pre-tokens use a heap instead.
_MAX_ROUND_SYMBOLS = 256
_SYMBOLS_PER_PASS = 1 << 18
_CHUNK_BYTES = 8 << 20
_PROBE_TEXT = "  Unbelievably  spaced\tﬁne-print, ① 2024 naïve 東京 \U0001f9ea\r\n"


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules. Symbol 0 represents any out-of-vocabulary character.

    ``pairs`` holds the key ``left * len(fallback) + right`` of each merge. ``ranks`` and
    ``results`` end with a sentinel entry for unlisted pairs. ``fallback`` holds the number of byte
    fallback tokens, beyond the first, for each symbol that is not itself a vocabulary piece.
    """

    symbol_of_point: np.ndarray
    fallback: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "MergeTable":
        """Load a SentencePiece BPE model with byte fallback and no normalisation."""
        model = SentencePieceProcessor(model_path)
        scores = get_piece_scores(model)
        table = cls._of_scores(scores)
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in scores)
        if has_multiword_pieces or table.count(pa.array([_PROBE_TEXT]))[0] != len(
            model.encode(_PROBE_TEXT)
        ):
            raise ValueError(f"{model_path} is no plain BPE model with byte fallback")
        return table

    @classmethod
    def _of_scores(cls, scores: dict[str, float]) -> "MergeTable":
        characters = sorted(set("".join(scores)))
        texts = dict.fromkeys([*characters, *scores])
        scores_desc = sorted({*scores.values()})[::-1]
        symbol_ids = {text: index for index, text in enumerate(texts, 1)}
        rank_by_score = {score: index for index, score in enumerate(scores_desc)}
        merges = [
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                rank_by_score[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        ]
        left, right, ranks, results = np.array(merges, np.int64).reshape(-1, 4).T
        symbol_of_point = np.zeros(ord(characters[-1]) + 2, np.int32)
        symbol_of_point[code_points("".join(characters))] = np.arange(
            1, len(characters) + 1
        )
        fallback = [
            0,
            *(0 if text in scores else len(text.encode()) - 1 for text in texts),
        ]
        return cls(
            symbol_of_point,
            np.array(fallback),
            pd.Index(left * len(fallback) + right),
            np.append(ranks, _NO_MERGE).astype(np.int32),
            np.append(results, 0).astype(np.int32),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words = _pre_tokenize(texts)
        distinct_words, inverse = words.distinct()
        counts = np.zeros(len(distinct_words), np.int64)
        for batch in slice_by_size(
            pc.binary_length(distinct_words).to_numpy(), _SYMBOLS_PER_PASS
        ):
            counts[batch] = self._count_pre_tokens(
                distinct_words[batch].cast(pa.large_string())
            )
        return row_sums(counts[inverse], words.offsets)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        points = code_points(get_bytes_and_offsets(pre_tokens)[0].tobytes().decode())
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        symbols = self.symbol_of_point.take(points, mode="clip")
        unknown = np.flatnonzero(symbols == 0)
        counts = row_sums(
            utf8_lengths(points[unknown]) - 1, np.searchsorted(unknown, offsets)
        )
        is_short = lengths <= _MAX_ROUND_SYMBOLS
        counts[is_short] += self._merge_in_rounds(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            counts[row] += self._merge_by_heap(symbols[offsets[row] : offsets[row + 1]])
        return counts

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(
            left.astype(np.int64) * len(self.fallback) + right
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges to a ragged array of symbols and return the token count of each row."""
        counts = np.zeros(len(lengths), np.int64)
        rows = np.arange(len(lengths))
        offsets = lengths_to_offsets(lengths)
        # ``merges[i]`` is the merge rule for symbols i and i + 1; it is -1 at the end of a row.
        merges = self._merges(symbols, np.roll(symbols, -1))
        merges[offsets[1:] - 1] = -1
        while len(rows):
            # Pack the position into the low bits so rank ties resolve to the leftmost pair.
            keys = self.ranks[merges].astype(np.int64) << 32 | np.arange(len(symbols))
            min_keys = np.minimum.reduceat(keys, offsets[:-1])
            done = min_keys >> 32 == _NO_MERGE
            done_positions = concat_ranges(offsets[:-1][done], lengths[done])
            fallback_counts = row_sums(
                self.fallback[symbols[done_positions]],
                lengths_to_offsets(lengths[done]),
            )
            counts[rows[done]] = lengths[done] + fallback_counts

            positions = min_keys[~done] & 0xFFFFFFFF
            pos_in_row = positions - offsets[:-1][~done]
            symbols[positions] = self.results[merges[positions]]
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[positions + 1] = keep_mask[done_positions] = False
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            rows, lengths = rows[~done], lengths[~done] - 1
            offsets = lengths_to_offsets(lengths)

            positions = offsets[:-1] + pos_in_row
            merges[positions] = -1
            changed = np.append(
                positions[pos_in_row > 0] - 1, positions[pos_in_row < lengths - 1]
            )
            merges[changed] = self._merges(symbols[changed], symbols[changed + 1])
        return counts

    def _merge_by_heap(self, row: np.ndarray) -> int:
        """Count one long row's tokens with a heap and a linked list, using the same merge order."""
        symbols, end = row.tolist(), len(row)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                left, right = symbols[pos], symbols[next_pos[pos]]
                if (pair := left * len(self.fallback) + right) in self.pairs:
                    merge = self.pairs.get_loc(pair)
                    entry = (
                        self.ranks.item(merge),
                        pos,
                        left,
                        right,
                        self.results.item(merge),
                    )
                    heapq.heappush(heap, entry)

        for pos in np.flatnonzero(self._merges(row[:-1], row[1:]) >= 0).tolist():
            push_candidate(pos)
        while heap:
            _, pos, left, right, result = heapq.heappop(heap)
            if (
                symbols[pos] == left
                and next_pos[pos] < end
                and symbols[next_pos[pos]] == right
            ):
                symbols[pos], symbols[next_pos[pos]] = result, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        remaining = [symbol for symbol in symbols if symbol is not None]
        return len(remaining) + self.fallback[remaining].sum()


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` excluding BOS and EOS tokens.

    ``model_path`` must be a SentencePiece BPE model with byte fallback and no normalisation; other
    models are rejected. Special tokens are treated as plain text, and null or empty text has 0
    tokens. Rows are counted independently, with no length limit and no shuffle. An existing
    ``n_tokens`` column is overwritten.
    """
    table = MergeTable.load(model_path)
    return with_text_fields(
        documents,
        _count_chunk_tokens,
        "n_tokens bigint",
        table,
        chunk_bytes=_CHUNK_BYTES,
    )


def _count_chunk_tokens(chunk: pa.RecordBatch, table: MergeTable) -> dict:
    return {"n_tokens": table.count(chunk["text"])}


def _pre_tokenize(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text and split before each run of spaces."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    if SPACE_MARKER.encode() in data.tobytes():
        data, byte_offsets = get_bytes_and_offsets(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
    non_empty = np.diff(byte_offsets) > 0
    data = np.insert(data, byte_offsets[:-1][non_empty], ord(" "))
    space_mask = data == ord(" ")
    split_points = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    return split_runs(
        data,
        byte_offsets + lengths_to_offsets(non_empty),
        np.ones(len(data), bool),
        split_points,
    )

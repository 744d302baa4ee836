"""Split a batch of texts into words, recording each word's Unicode script and offsets."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    find_run_offsets,
    iter_text_chunks,
    unpack_binary,
)
from tillhouse.llm.documents import valid_text

# Unicode blocks of widely used scripts. Letters outside these ranges map to the script "Other".
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("None", *SCRIPT_RANGES, "Other")
CHUNK_BYTES = 2 << 20
_COMBINING_MARK = 255


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into lowercased words: maximal runs of same-script letters and combining marks.

    Attributes:
        bounds: the index of each text's first word, followed by the total word count.
        starts, ends: each word's character offsets in its text.
        kinds: each word's index into the dictionary of distinct words.
        letters, letter_bounds: the code points of the distinct words and their per-word offsets.
        scripts: each distinct word's index into `SCRIPTS`.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize `texts`, which must be non-null and valid UTF-8."""
        char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        scripts, letters = _extract_scripts_and_letters(texts, char_offsets)

        is_boundary = np.zeros(len(scripts) + 1, bool)
        is_boundary[1:-1] = scripts[1:] != scripts[:-1]
        is_boundary[char_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]

        dict_encoded = pack_binary(
            letters, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        word_ids = dict_encoded.indices.to_numpy()
        word_scripts = np.zeros(len(dict_encoded.dictionary), int)
        word_scripts[word_ids] = scripts[starts]
        word_offsets = np.searchsorted(starts, char_offsets)
        text_starts = char_offsets[segment_ids(word_offsets)]
        letters_and_offsets = unpack_binary(dict_encoded.dictionary, np.uint32)
        return cls(
            word_offsets,
            starts - text_starts,
            ends - text_starts,
            word_ids,
            *letters_and_offsets,
            word_scripts,
        )

    def spellings(self) -> list[str]:
        """Return the distinct words as strings."""
        letters = self.letters.tobytes().decode("utf-32-le")
        return [
            letters[start:end] for start, end in pairwise(self.letter_bounds.tolist())
        ]

    def spans(
        self, first_word: np.ndarray, last_word: np.ndarray, **extra_fields
    ) -> pa.Array:
        """Convert inclusive word index ranges to per-text spans with `start`, `end` and extra fields."""
        columns = {
            "start": self.starts[first_word],
            "end": self.ends[last_word],
            **extra_fields,
        }
        spans = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(np.searchsorted(first_word, self.bounds), spans)


def apply_to_words(
    func: Callable[[TokenizedTexts], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Tokenize the `text` column and apply `func` in an Arrow UDF, in chunks of whole texts."""

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = list(iter_text_chunks(texts, chunk_bytes)) or [slice(0)]
        return pa.concat_arrays(
            [func(TokenizedTexts.of(texts[chunk])) for chunk in chunks]
        )

    return arrow_udf(process_texts, result_type)(valid_text())


def _extract_scripts_and_letters(
    texts: pa.Array | pa.ChunkedArray, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every character's script index and the lowercase code points of those with a script."""
    code_points = np.frombuffer(
        unpack_binary(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points)
    script_lookup = np.zeros(len(counts), np.uint8)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        script_lookup[code_point], lowercase_lookup[code_point] = _get_script_index(
            code_point
        ), ord(chr(code_point).lower()[0])
    scripts = _resolve_combining_marks(script_lookup[code_points], char_offsets)
    return scripts, lowercase_lookup[code_points[scripts > 0]]


def _get_script_index(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return _COMBINING_MARK if category == "M" else 0
    matching_scripts = (
        name
        for name, blocks in SCRIPT_RANGES.items()
        if any(low <= code_point <= high for low, high in blocks)
    )
    return SCRIPTS.index(next(matching_scripts, "Other"))


def _resolve_combining_marks(
    scripts: np.ndarray, char_offsets: np.ndarray
) -> np.ndarray:
    """Assign each combining mark the script of the preceding base character in the same text."""
    mark_indices = np.flatnonzero(scripts == _COMBINING_MARK)
    run_offsets = find_run_offsets(
        mark_indices - np.arange(len(mark_indices)),
        np.searchsorted(char_offsets, mark_indices, "right"),
    )
    run_starts = mark_indices[run_offsets[:-1]]
    base_scripts = np.where(
        np.isin(run_starts, char_offsets), 0, scripts[run_starts - 1]
    )
    scripts[mark_indices] = np.repeat(base_scripts, np.diff(run_offsets))
    return scripts

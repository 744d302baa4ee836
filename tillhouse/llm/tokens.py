"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    iter_text_chunks,
    unpack_binary,
)
from tillhouse.llm.documents import document_id, valid_text

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 << 20
_ENCODE_BYTES = 1 << 14
_CACHE_BYTES = 48 << 20
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,!?;:"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer JSON file, read once and shipped to executors, and its end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and encodes each run of letters independently.
    A text's ids are then the concatenated ids of its words, so each task can cache them per word.
    """

    path: str
    end_id: int
    by_word: bool = False

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and token `ids`, as little-endian uint32 ending with `end_id`.

        No other special tokens are added. Null text is treated as empty. `doc_tokens` is the row's
        token count, and `local_offset` is the token count of all preceding rows in its partition.
        """
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder = _Encoder(Tokenizer.from_str(tokenizer_json))
            tokens_emitted = 0
            for batch in batches:
                for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                    texts = batch["text"][chunk]
                    ids, offsets = (
                        encoder.by_word(texts) if self.by_word else encoder.whole(texts)
                    )
                    terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                    offsets = offsets + np.arange(len(offsets))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "ids": pack_binary(terminated_ids, offsets),
                            "doc_tokens": np.diff(offsets),
                            "local_offset": tokens_emitted + offsets[:-1],
                        }
                    )
                    tokens_emitted += len(terminated_ids)

        schema = "doc_id long, ids binary, doc_tokens long, local_offset long"
        return docs.select(document_id(), valid_text()).mapInArrow(
            encode_batches, schema
        )


class _Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, ID_TYPE)], []
        for chunk in iter_text_chunks(texts, _ENCODE_BYTES):
            chunk_texts = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE))
            lengths += map(len, ids_per_text)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        ids, offsets = unpack_binary(
            self._ids.take(cache_indices[dict_encoded.indices.to_numpy()]), ID_TYPE
        )
        return ids, offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into one binary value.

        Most tokenizer time goes to normalization and pre-tokenization rather than merges. For plain
        words (Latin letters with optional trailing punctuation), those steps are applied in bulk.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        encoded_parts = _encode_distinct(stems, self._merged), _encode_distinct(
            remainders, self.whole
        )
        return pc.binary_join_element_wise(*encoded_parts, b"")

    def _merged(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized_stems = (
            " ".join(stems.to_pylist())
            .translate(self._spelling())
            .split(" ")[: len(stems)]
        )
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for stem in normalized_stems:
            ids += [token.id for token in tokenize(stem)]
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def _spelling(self) -> dict[int, str]:
        """Build a translation table from each plain letter to its normalized, pre-tokenized form."""
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _encode_distinct(texts: pa.Array, encode: Callable[[pa.Array], tuple]) -> pa.Array:
    dict_encoded = texts.dictionary_encode()
    return pack_binary(*encode(dict_encoded.dictionary)).take(dict_encoded.indices)

"""Tests that sequence packing round-trips exactly to the token IDs of the full texts."""

from __future__ import annotations

import os
from itertools import groupby
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, generate_text
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import VOCABULARY_FILE, packing, read_table
from tillhouse.llm.tokens import Vocabulary


def load_vocabulary(name=VOCABULARY_FILE):
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 1, name == VOCABULARY_FILE
    )


def expected_token_ids(rows, name=VOCABULARY_FILE):
    encode = Tokenizer.from_file(load_vocabulary(name).path).encode
    return [
        (n, [*encode(text or "", add_special_tokens=False).ids, 1]) for n, text in rows
    ]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_all_documents(spark, settings, name):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(1)
    edge_cases = [
        *"aΣé'sİ9.😀\u0301 \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\0\1",
        "<|endoftext|>",
        "'ll",
    ]
    rows = [(n, "".join(rng.choices(edge_cases, k=n))) for n in range(120)]
    rows += [
        (200, None),
        (None, "no id"),
        (7, "again"),
        (7, "again"),
        (201, generate_text(rng, 30_000)),
    ]
    segments = pack_documents(documents(spark, rows), load_vocabulary(name), 100)
    sequences = sorted(assemble_sequences(segments, -1, 100).collect())

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {100}
    restored = []
    for sequence in sequences:
        for offset, length, doc_id, start in sequence.boundaries:
            if start == 0:
                restored.append((doc_id, []))
            assert (doc_id, start) == (restored[-1][0], len(restored[-1][1]))
            restored[-1][1].extend(sequence.input_ids[offset : offset + length])
    assert sort_rows(restored) == sort_rows(expected_token_ids(rows, name))


@pytest.mark.parametrize(
    ("count", "wanted"), [(0, []), (3, [[1, 1, 1, 0, 0, 0]]), (4, [[1] * 4])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, wanted):
    segments = pack_documents(documents(spark, [(1, "")] * count), load_vocabulary(), 6)
    assert [
        row.input_ids for row in assemble_sequences(segments, 0, 6).collect()
    ] == wanted


def test_packing_preserves_document_sort_order(spark, many_partitions):
    docs = documents(spark, [(n, "word " * (n % 5)) for n in range(200)]).orderBy(
        "doc_id"
    )
    first_segments = pack_documents(docs, load_vocabulary(), 16).filter("start = 0")
    doc_offsets = collect_sorted_rows(first_segments, "doc_offset", "doc_id")
    assert [doc_id for _, doc_id in doc_offsets] == list(range(200))


def test_packing_query_covers_documents_without_gaps_or_overlaps(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids_by_doc = dict(
        expected_token_ids(
            collect_sorted_rows(
                read_table(spark, data_dir, "documents"), "doc_id", "text"
            )
        )
    )
    segments = sorted(
        packing(spark, data_dir).collect(), key=lambda s: (s.sequence_id, s.offset)
    )
    global_offset = 0
    for segment in segments:
        token_ids = np.array(ids_by_doc[segment.doc_id], "<u4")
        assert segment.ids_crc32 == crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 2048)
        assert (
            segment.doc_tokens == len(token_ids)
            and segment.offset + segment.length <= 2048
        )
        global_offset += segment.length
    lengths = {
        n: sum(s.length for s in group)
        for n, group in groupby(segments, lambda s: s.doc_id)
    }
    assert lengths == {n: len(token_ids) for n, token_ids in ids_by_doc.items()}

"""Test that packed sequences preserve token IDs and that histogram packing matches per-piece packing."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm.jobs import packed_pieces
from tallyward.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from tallyward.llm.tables import read_corpus
from tallyward.llm.tokens import DEFAULT_VOCABULARY, TextEncoder
from tallyward.schemas import INT
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table, collect_sorted_tuples


def get_tokenizer_path(name=DEFAULT_VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield from (
            (doc_id, start, tuple(token_ids[start : start + capacity]))
            for start in range(0, len(token_ids), capacity)
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 32:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 32)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(pack_lengths)
    assert len(patterns) <= 2 * len(histogram)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_sequences_contain_every_token_exactly_once(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n % 40)) for n in range(150)],
        (200, generate_text(200, 20_000)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows),
        TextEncoder(spark, get_tokenizer_path(name)),
        capacity=64,
    )
    sequences = assemble_sequences(
        pack_pieces(pieces, capacity=64), capacity=64, pad_id=7
    ).collect()
    chunk_counts = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            chunk_counts[
                piece.doc_id, piece.start, tuple(token_ids[piece.offset : offset])
            ] += 1
        assert offset == sequence.n_tokens
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (64 - offset)
        )
    assert chunk_counts == Counter(
        compute_reference_chunks(rows, get_tokenizer_path(name), 64)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_packed_corpus_has_correct_checksums_and_low_padding(spark, sample_dir):
    manifest = packed_pieces(spark, sample_dir).collect()
    rows = collect_sorted_tuples(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*key, zlib.crc32(np.array(token_ids, TOKEN_ID_DTYPE)))
        for *key, token_ids in compute_reference_chunks(
            rows, get_tokenizer_path(), 2048
        )
    ]
    assert (
        sorted((piece.doc_id, piece.start, piece.ids_crc32) for piece in manifest)
        == expected
    )
    assert sum(piece.length for piece in manifest) > 0.97 * 2048 * len(
        {piece.sequence_id for piece in manifest}
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(table(spark, [(length,), (8,)], length=INT), capacity=8)

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chaintally.llm.packing import SequenceLimits, Piece, fill_sequences, pack_examples
from chaintally.llm.tokenizing import TextEncoder, is_word_level_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, physical_plan, random_text


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def validate_sequences(pieces: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert total <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_each_token_exactly_once(spark, name):
    rng = random.Random(8)
    rows = [(doc_id, random_text(rng, rng.randint(40, 60))) for doc_id in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        (9100, random_text(rng, 5000)),
        (9101, "It's ΟΔΟΣ 12,5 x<|endoftext|> 's <|ENDOFTEXT|> <|startoftext|>"),
    ]
    limits = SequenceLimits(tokens=256)
    packed_df = pack_examples(
        make_documents(spark, rows),
        vocabulary(name),
        2,
        limits,
        max_gap=2,
        pool_size=32,
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(vocabulary(name))

    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 256 * len(
        validate_sequences(pieces, limits)
    )
    assert "Exchange" not in physical_plan(packed_df)


def test_cached_word_encoding_matches_full_text_encoding():
    rng = random.Random(18)
    tokenizer_json = Path(vocabulary()).read_text(encoding="utf-8")
    fragments = [
        *"aBßÉ×Σİ.,,^'1   \n\u00a0\u0301\x1c",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    cached = TextEncoder(tokenizer_json, True)
    uncached = TextEncoder(tokenizer_json, False)
    assert is_word_level_tokenizer(tokenizer_json)
    for length in (0, 3, 30, 30):
        texts = pa.array(
            [None, *("".join(rng.choices(fragments, k=length)) for _ in range(500))]
        )
        assert [ids.tolist() for ids in cached.encode(texts)] == [
            ids.tolist() for ids in uncached.encode(texts)
        ]


def test_packs_instructions_within_limits_without_splitting(spark):
    # The prompts and answers are synthetic.
    rng = random.Random(9)
    rows = [
        (
            i,
            random_text(rng, rng.randint(0, 12)),
            random_text(rng, rng.randint(0, 20)) or None,
        )
        for i in range(500)
    ]
    limits = SequenceLimits(tokens=200, segments=5, loss_tokens=70)
    examples_df = make_documents(
        spark, rows, "doc_id long, text string, question string"
    )
    pieces = pack_examples(
        examples_df, vocabulary(), 2, limits, prompt_column="question"
    ).collect()
    tokenizer = Tokenizer.from_file(vocabulary())

    loss_tokens = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text, _ in rows
    }
    assert sorted((piece.doc_id, piece.loss_tokens) for piece in pieces) == sorted(
        loss_tokens.items()
    )
    min_sequences = max(
        sum(piece.length for piece in pieces) / 200,
        len(pieces) / 5,
        sum(loss_tokens.values()) / 70,
    )
    assert len(validate_sequences(pieces, limits)) <= 1.15 * min_sequences


def test_heuristic_pairs_complementary_examples():
    examples = [
        Piece(i, np.zeros(5, np.uint32), 0, 5, prompt_tokens)
        for i, prompt_tokens in enumerate([0, 0, 4, 4])
    ]
    sequences = fill_sequences(
        examples, SequenceLimits(tokens=10, segments=4, loss_tokens=6), None, 8
    )
    assert [[piece.doc_id for piece in pieces] for pieces in sequences] == [
        [0, 2],
        [1, 3],
    ]


def test_empty_table(spark):
    assert pack_examples(make_documents(spark, []), vocabulary(), 2).collect() == []

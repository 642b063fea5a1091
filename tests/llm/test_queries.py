"""Test the corpus queries on the sample tables against SQL and Python reference implementations."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chaintally.llm import expected_sql, queries
from tests.compare import as_tuples, assert_same_rows, assert_same_tuples
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_packing import vocabulary
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_substring_dedup import brute_force


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        as_tuples(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, expected_sql.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, expected_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_secret_digests(spark, data_dir, texts):
    def summarize_spans(text: str) -> tuple:
        spans = reference_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            *counts,
            sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest(),
        )

    actual = as_tuples(queries.secret_spans(spark, data_dir).drop("spans"))
    assert_same_tuples(
        actual, [(doc_id, *summarize_spans(text)) for doc_id, text in texts.items()]
    )


def test_repeated_passage_digests(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(list(texts.items()), 400)
    ]
    assert_same_tuples(as_tuples(queries.repeated_passages(spark, data_dir)), expected)


def test_language_model_training_excludes_held_out_texts(spark, data_dir, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3, 1
    )
    expected = [
        (doc_id, held_out[doc_id], model.occurrences.total(), *model.scores(text))
        for doc_id, text in texts.items()
    ]
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert_same_tuples(
        as_tuples(queries.language_model_scores(spark, data_dir).select(*columns)),
        expected,
    )


def test_piece_checksums(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary())
    for piece in queries.packed_sequences(spark, data_dir).collect():
        ids = np.array(
            [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 2],
            "<u4",
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )

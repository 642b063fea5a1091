"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.llm.jaccard import find_similar_documents
from chaintally.llm.language_model import fit_kneser_ney, score_texts
from chaintally.llm.line_dedup import dedup_lines
from chaintally.llm.mixing import plan_copies
from chaintally.llm.packing import SequenceLimits, pack_examples
from chaintally.llm.quality import fit_quality_model, classify_quality
from chaintally.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from chaintally.llm.substring_dedup import remove_repeated_substrings
from chaintally.llm.top_k import quantize, top_k_search
from chaintally.llm.url_filter import UrlRule, fit_url_model, classify_urls

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on `labelled_urls(url, blocked)`."""
    classified_df = classify_urls(
        pages.select("page_id", "url"), fit_url_model(labelled_urls), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix at 150% of the corpus size, cycling source weights 5, 2, 1 and capping sampling rates at 2."""
    return plan_copies(docs, weights=(5, 2, 1), budget=1.5, max_rate=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words it contributes to the mix (`taken`)."""
    plan_df = training_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [secret_pattern.kind for secret_pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the rules learned from `labels`."""
    docs = read_table(spark, data_dir, "documents")
    classified_df = classify_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "cast(size(spans) as long) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at a Jaccard threshold of 0.9 on 3-word shingles."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, holding out 1/7 from training by id hash."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 7 <=> 2")
    model = fit_kneser_ney(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return the pieces, with a checksum in place of their token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = pack_examples(
        docs, tokenizer_file, end_id=2, limits=SequenceLimits(tokens=4096), max_gap=16
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `training_sequences` on the full documents table."""
    return training_sequences(read_table(spark, data_dir, "documents"))

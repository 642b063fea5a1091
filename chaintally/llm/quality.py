"""Classify document quality with interpretable threshold rules learned from labelled examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.decision_list import Rule, first_matching_rule, learn_rules
from chaintally.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from chaintally.llm.storage import Workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BASE_FAILED_SQL = (
    f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

# Feature columns available to the learned rules.
FEATURES = (
    "symbol_share",
    "odd_mark_share",
    "upper_share",
    "digit_share",
    "repeat_share",
    "dup_line_share",
    "mean_word_length",
    "n_flagged_words",
)


@dataclass(frozen=True)
class QualityModel:
    """Ordered rejection rules and the word list used to compute `n_flagged_words`."""

    rules: Sequence[Rule] = ()
    flagged_words: Sequence[str] = ()


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000
) -> QualityModel:
    """Fit a model to reject documents that `labels(doc_id, quality, toxic)` marks as low quality (0) or toxic (1).

    At most `max_labelled` labelled documents are sampled by a hash of their id. Only their statistics are
    collected to the driver, and only for documents that pass the base checks in `classify_quality`.

    Label rows with a null id or with neither label are ignored. If labels for an id conflict, the worst
    takes precedence. Without labels the model has no rules.
    """
    doc_labels = (
        labels.filter("quality is not null or toxic = 1")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(toxic <=> 1) as is_toxic"),
            F.expr("bool_or(quality <=> 0 or toxic <=> 1) as is_bad"),
        )
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = F.broadcast(doc_labels.orderBy(*sort_keys).limit(max_labelled))
        sample = workspace.store(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        ).rows
        flagged_words = _learn_flagged_words(sample)
        training_df = with_text_statistics(sample, flagged_words).filter(
            f"not ({_BASE_FAILED_SQL})"
        )
        rows = (
            training_df.select("doc_id", "is_bad", *FEATURES)
            .orderBy(*sort_keys, *FEATURES)
            .limit(max_labelled)
            .collect()
        )
    features = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return QualityModel(
        learn_rules(features, np.array([row.is_bad for row in rows], bool)),
        flagged_words,
    )


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the `with_text_statistics` columns, `base_failed`, the first matching rejection `rule`, and `kept`.

    `base_failed` flags texts with fewer than 50 words, or with over half of their words in repeated trigrams.
    `kept` is true if a row passes both the base checks and the learned rules. Rows are classified independently,
    without a shuffle. A null text has no words and fails, duplicate rows are preserved, and added columns
    replace existing columns of the same name.
    """
    stats_df = with_text_statistics(docs, model.flagged_words)
    classified_df = stats_df.withColumns(
        {
            "base_failed": F.expr(_BASE_FAILED_SQL),
            "rule": first_matching_rule(model.rules),
        }
    )
    return classified_df.withColumn("kept", F.expr("not base_failed and rule is null"))


def with_text_statistics(
    docs: DataFrame, flagged_words: Sequence[str] = ()
) -> DataFrame:
    """Add per-document counts and the derived ratios in `FEATURES` to `docs(text, ...)`.

    `word_chars` counts code points in words, `n_symbols` counts characters in `#*$%&|<>`, `n_dup_lines` counts
    lines that contain a word and duplicate an earlier line, and `n_repeat_words` counts words in repeated trigrams.
    `n_odd_marks` counts ASCII punctuation that is uncommon in prose. Ratios are 0 when there is nothing to count.
    """
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        flagged = F.array_distinct(
            F.filter(words, lambda word: word.isin(*flagged_words))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_odd_marks": count_matches(r"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
            "n_upper": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_flagged_words": F.size(flagged),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts_df = with_struct_fields(
        docs,
        let(
            extract_words(text),
            lambda words: let(
                lines_with_words, lambda lines: build_counts(words, lines)
            ),
        ),
    )
    return counts_df.withColumns(
        {
            "symbol_share": safe_divide("n_symbols", "word_chars"),
            "odd_mark_share": safe_divide("n_odd_marks", "word_chars"),
            "upper_share": safe_divide("n_upper", "word_chars"),
            "digit_share": safe_divide("n_digits", "word_chars"),
            "repeat_share": safe_divide("n_repeat_words", "n_words"),
            "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
            "mean_word_length": safe_divide("word_chars", "n_words"),
        }
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            previous = F.get(trigrams, index - 1)
            following = F.get(trigrams, index + 1)
            return (trigram["words"] == previous["words"]) | (
                trigram["words"] == following["words"]
            )

        spans = F.transform(
            F.filter(trigrams, is_repeated),
            lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return let(F.sort_array(_hash_trigrams(words)), count_covered_words)


def _hash_trigrams(words: Column) -> Column:
    """Return each trigram's hash (`words`) and start index (`at`). Requires at least three words."""

    def hash_trigram(index: Column) -> Column:
        return F.struct(
            F.xxhash64(words[index], words[index + 1], words[index + 2]).alias("words"),
            index.alias("at"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)


def _learn_flagged_words(sample: DataFrame, max_words: int = 2000) -> list[str]:
    """Return the most frequent words found in at least five toxic texts and at most a quarter as many non-toxic ones.

    Texts with the same trigram MinHash count once, so near-duplicates do not cause ordinary words to be flagged.
    """
    texts = with_struct_fields(
        sample, F.struct(extract_words(text_or_empty()).alias("words"))
    ).filter("size(words) >= 3")
    texts = with_struct_fields(
        texts,
        F.struct(F.array_min(_hash_trigrams(F.col("words"))["words"]).alias("family")),
    )
    words = texts.select(
        "family", "is_toxic", F.explode(F.array_distinct("words")).alias("word")
    ).distinct()
    word_counts = words.groupBy("word").agg(
        F.count("*").alias("n_texts"), F.count_if("is_toxic").alias("n_toxic")
    )
    toxic_words = word_counts.filter("n_toxic >= 5 and n_toxic >= 0.8 * n_texts")
    return [
        row.word
        for row in toxic_words.orderBy(F.desc("n_toxic"), "word")
        .limit(max_words)
        .collect()
    ]

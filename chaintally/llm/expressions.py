"""Column expressions shared by multiple operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_CHUNK_SIZE = 256


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Tokenize `text` on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `df` as top-level columns, replacing any columns of the same name.

    The struct is evaluated once per row because predicate pushdown cannot copy its expression below the generator.
    """
    inlined_fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(inlined_fields).columns}
    return df.select(
        *(
            quote_identifier(name)
            for name in df.columns
            if name.lower() not in field_names
        ),
        inlined_fields,
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def row_id_columns() -> list[Column]:
    """Return a composite key of two non-null longs, `owner` and `version`.

    The key distinguishes documents even when their ids are duplicated or null.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("owner"),
        F.xxhash64(doc_id, "text").alias("version"),
    ]


def _prefix_sums_from(start: Column, values: Column) -> Column:
    return F.aggregate(
        values,
        F.array(start),
        lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an int array. Chunking avoids copying a long array at every step."""

    def scan_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, value: acc + value),
        )
        offsets = F.slice(_prefix_sums_from(F.lit(0), chunk_sums), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                offsets,
                chunks,
                lambda offset, chunk: F.slice(
                    _prefix_sums_from(offset, chunk), 2, _PREFIX_SUM_CHUNK_SIZE
                ),
            )
        )

    def split_into_chunks(array: Column) -> Column:
        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_PREFIX_SUM_CHUNK_SIZE)
        )
        return F.transform(
            chunk_starts, lambda start: F.slice(array, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    return let(let(values, split_into_chunks), scan_chunks)

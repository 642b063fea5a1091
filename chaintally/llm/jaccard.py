"""An exact Jaccard self-join on word shingles, using vertical partitioning (after Rong et al., ICDE 2017).

The global shingle order is partitioned into fragments. Counts are computed per fragment and then summed:

1. Deduplicate identical shingle sets.
2. Count the shingles that are unique to each set, and prune sets that have too many to reach the threshold.
3. Apply prefix filtering: similar sets must share one of their rarest shingles. Sets that do form connected
   components, which are split into blocks of bounded size. Two blocks that share such a shingle form a tile.
4. Count the per-fragment overlaps of each tile's pairs, and sum them to find the matches.

Pairs exist only as cells of a tile's matrix, never as rows. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chaintally.llm import shingles
from chaintally.llm.batches import map_groups
from chaintally.llm.components import LABEL_BYTES, label_components
from chaintally.llm.expressions import quote_identifier, row_id_columns
from chaintally.llm.storage import (
    MaterializedTable,
    Workspace,
    materialize,
    partition_count,
)
from chaintally.operators.joins import allow_skew_split

SHINGLES_PER_FRAGMENT = 4_000_000
MIN_FRAGMENTS = 48
SHINGLES_PER_BLOCK = 1_000_000

_SET_BYTES = 64


def find_similar_documents(
    docs_df: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = 512,
    fragments_per_tile: int = 4,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs_df(doc_id, text, ...)`.

    Each text becomes a set of shingles of `n_words` words, with A-Z lowercased; a shorter text is a single
    shingle. Rows match if the Jaccard similarity of their sets is at least `threshold`. `n_links` counts the
    other rows that a row matches, and `component_id` is the smallest id in its connected component, including its own.

    Null texts and texts without words never match. Duplicate rows match each other. Null ids sort last.
    Other columns are ignored, and empty input produces no rows.
    """
    return _find_components(
        docs_df, n_words, threshold, sets_per_block, fragments_per_tile
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `find_similar_documents` component, preserving all columns.

    If several rows have that id, one is kept. Rows without words are deduplicated only by exact id and text.
    """
    canonical_df = _find_components(docs_df, n_words, threshold).where(
        "version = first.version"
    )
    canonical_keys = materialize(
        canonical_df.groupBy("owner", "version").agg(F.count("*").alias("n_rows"))
    )
    keyed_df = docs_df.select(*row_id_columns(), F.struct("*").alias("row"))
    keyed_df = keyed_df.join(canonical_keys.lookup(_SET_BYTES), ["owner", "version"])
    deduplicated_df = keyed_df.where("n_rows = 1").select("row")
    if not canonical_keys.rows.where("n_rows > 1").isEmpty():
        deduplicated_df = deduplicated_df.union(
            keyed_df.where("n_rows > 1")
            .dropDuplicates(["owner", "version"])
            .select("row")
        )
    return deduplicated_df.select(
        *(f"row.{quote_identifier(name)}" for name in docs_df.columns)
    )


def _find_components(
    docs_df: DataFrame,
    n_words: int,
    threshold: float,
    sets_per_block: int = 512,
    fragments_per_tile: int = 4,
) -> DataFrame:
    """Return each row's key columns, `size` and `n_links`, with the smallest row key in its component as `first`."""
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be at least 1, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), *row_id_columns(), F.col("text").cast("string")
    )
    summary_schema = "doc_id long, owner long, version long, set_key long, size long"
    doc_summaries = materialize(
        texts_df.mapInArrow(partial(shingles.summarize_sets, n_words), summary_schema)
    )
    row_key = F.struct("owner", "version", "doc_id")
    with Workspace(docs_df.sparkSession) as workspace:
        docs_by_set = (
            doc_summaries.compact().where("size > 0").groupBy("set_key", "size")
        )
        distinct_sets = workspace.store(
            docs_by_set.agg(F.count("*").alias("copies"), F.min(row_key).alias("first"))
        )
        candidates = workspace.store(
            _find_candidate_sets(texts_df, distinct_sets, n_words, min_similarity)
        )
        segmented_df = workspace.store(
            _build_segmented_sets(texts_df, candidates, n_words, fragments_per_tile)
        ).rows
        tile_assignments = _assign_tiles(
            segmented_df, min_similarity, sets_per_block, workspace
        )
        edges_df = workspace.store(
            _find_similarity_links(segmented_df, tile_assignments, min_similarity)
        ).compact()
        labels = label_components(
            edges_df.selectExpr("set_key as left", "root as right"), workspace
        )
        degrees = workspace.store(
            edges_df.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
        )
        labelled_df = (
            distinct_sets.compact()
            .join(labels.lookup(LABEL_BYTES), F.expr("set_key = node"), "left")
            .join(degrees.lookup(LABEL_BYTES), "set_key", "left")
            .selectExpr(
                "set_key",
                "first",
                "nvl(label, set_key) as label",
                "copies - 1 + nvl(n_links, 0) as n_links",
            )
            .where("n_links > 0")
        )
        canonical_df = labelled_df.groupBy("label").agg(F.min("first").alias("first"))
        matched_sets = materialize(
            labelled_df.drop("first")
            .join(allow_skew_split(canonical_df), "label")
            .drop("label")
        )
    joined_df = doc_summaries.rows.join(
        matched_sets.lookup(2 * _SET_BYTES), "set_key", "left"
    )
    return joined_df.withColumns(
        {
            "first": F.coalesce("first", row_key),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _meets_min_overlap(n_shared: Column, min_similarity: Fraction) -> Column:
    """Check whether `n_shared` meets the minimum overlap that a set of `size` shingles needs to match another set."""
    return min_similarity.denominator * n_shared.cast(
        "long"
    ) >= min_similarity.numerator * F.col("size")


def _find_candidate_sets(
    texts_df: DataFrame,
    distinct_sets: MaterializedTable,
    n_words: int,
    min_similarity: Fraction,
) -> DataFrame:
    n_shingles = (
        distinct_sets.compact().agg(F.expr("nvl(sum(size * copies), 0)")).first()[0]
    )
    n_fragments = partition_count(n_shingles, SHINGLES_PER_FRAGMENT, MIN_FRAGMENTS)
    build_postings = partial(shingles.build_postings, n_words, n_fragments)
    postings_df = texts_df.select("text").mapInArrow(
        build_postings, from_arrow_schema(shingles.POSTINGS_SCHEMA)
    )
    partial_counts_df = map_groups(
        postings_df,
        ["fragment"],
        shingles.count_unshared_shingles,
        "set_key long, n_private long",
    )
    unshared_counts_df = partial_counts_df.groupBy("set_key").agg(
        F.sum("n_private").alias("n_private")
    )
    candidates_df = distinct_sets.rows.join(
        unshared_counts_df, "set_key", "left"
    ).where(_meets_min_overlap(F.expr("size - nvl(n_private, 0)"), min_similarity))
    return candidates_df.select(
        "first.owner", "first.version", "set_key", "size", "copies"
    )


def _build_segmented_sets(
    texts_df: DataFrame, candidates: MaterializedTable, n_words: int, n_fragments: int
) -> DataFrame:
    candidate_texts_df = texts_df.join(
        candidates.lookup(_SET_BYTES), ["owner", "version"]
    ).select("set_key", "size", "copies", "text")
    schema = "set_key long, size long, copies long, segments array<array<long>>"
    return candidate_texts_df.dropDuplicates(["set_key"]).mapInArrow(
        partial(shingles.segment_sets, n_words, n_fragments), schema
    )


def _extract_prefixes(segmented_df: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles that any matching set must share one.

    Shingles that occur in only one set are excluded.
    """
    shingles_df = segmented_df.selectExpr(
        "set_key", "size", "explode(flatten(segments)) as shingle"
    )
    frequencies_df = shingles_df.groupBy("shingle").count().where("count > 1")
    frequency_rank = F.row_number().over(
        Window.partitionBy("set_key").orderBy(F.desc("count"), "shingle")
    )
    ranked_df = shingles_df.join(
        allow_skew_split(frequencies_df), "shingle"
    ).withColumn("place", frequency_rank)
    return ranked_df.where(_meets_min_overlap(F.col("place"), min_similarity)).select(
        "set_key", "shingle"
    )


def _assign_tiles(
    segmented_df: DataFrame,
    min_similarity: Fraction,
    sets_per_block: int,
    workspace: Workspace,
) -> MaterializedTable:
    """Assign each set a `block` and pair it with every `other` block that has a candidate match, including its own."""
    prefixes_df = workspace.store(
        _extract_prefixes(segmented_df, min_similarity)
    ).compact()
    min_set_keys_df = prefixes_df.groupBy("shingle").agg(
        F.min("set_key").alias("right")
    )
    star_edges_df = (
        prefixes_df.join(allow_skew_split(min_set_keys_df), "shingle")
        .selectExpr("set_key as left", "right")
        .distinct()
    )
    components = label_components(star_edges_df, workspace)
    labelled_df = segmented_df.select("set_key", "size").join(
        components.lookup(LABEL_BYTES), F.expr("set_key = node")
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("size") / SHINGLES_PER_BLOCK)
    )
    with_block_counts_df = labelled_df.join(
        allow_skew_split(labelled_df.groupBy("label").agg(n_blocks.alias("n_blocks"))),
        "label",
    )
    blocks = workspace.store(
        with_block_counts_df.selectExpr(
            "set_key", "xxhash64(label, pmod(set_key, n_blocks)) as block"
        )
    )
    postings_df = prefixes_df.join(blocks.lookup(LABEL_BYTES), "set_key")
    shingle_blocks_df = postings_df.groupBy("shingle").agg(
        F.sort_array(F.collect_set("block")).alias("others")
    )
    candidate_blocks_df = (
        postings_df.join(allow_skew_split(shingle_blocks_df), "shingle")
        .select("set_key", "block", "others")
        .distinct()
    )
    merged_df = candidate_blocks_df.groupBy("set_key", "block").agg(
        F.expr("array_distinct(flatten(collect_list(others))) as others")
    )
    return workspace.store(
        merged_df.selectExpr("set_key", "block", "explode(others) as other")
    )


def _find_similarity_links(
    segmented_df: DataFrame,
    tile_assignments: MaterializedTable,
    min_similarity: Fraction,
) -> DataFrame:
    tile_segments_df = segmented_df.join(
        tile_assignments.lookup(_SET_BYTES), "set_key"
    ).selectExpr(
        "least(block, other) as low",
        "greatest(block, other) as high",
        *("block", "set_key", "size", "copies"),
        "posexplode(segments) as (fragment, segment)",
    )
    tile_keys = ["low", "high"]
    sort_keys = ["block", "set_key"]
    partial_overlaps_df = map_groups(
        tile_segments_df,
        [*tile_keys, "fragment"],
        shingles.count_partial_overlaps,
        shingles.OVERLAPS_SCHEMA,
        sort_keys,
    )
    return map_groups(
        partial_overlaps_df,
        tile_keys,
        partial(shingles.link_tiles, min_similarity),
        "set_key long, root long, n_links long",
    )

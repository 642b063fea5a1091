"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Lines are normalized and exact duplicates are dropped. Each distinct line gets a word-level SimHash, split into blocks.
By the pigeonhole principle, two hashes that differ in fewer bits than there are blocks match on a whole block (Manku,
Jain and Das Sarma, WWW 2007). Two lines are linked if they share a block and meet the edit similarity threshold.

In a short line, one changed word would flip bits in every block. Each block therefore excludes a different segment of
the line, so it is unaffected by a typo, name or number that differs within that segment.

Edits scattered across a line affect every block, but leave the text between them intact. Lines are therefore also
compared if they share an anchor, a shingle whose hash is among the smallest in both (Broder, "On the Resemblance and
Containment of Documents"), and their full SimHashes are within a Hamming distance threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.llm.components import LABEL_BYTES, label_components
from chaintally.llm.expressions import (
    let,
    quote_identifier,
    row_id_columns,
    with_struct_fields,
)
from chaintally.llm.storage import (
    MaterializedTable,
    Workspace,
    materialize,
    partition_count,
    run_concurrently,
)
from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import PARQUET_CODEC, union_all

LINES_PER_SHARD = 1024
LINES_PER_WAVE, _MAX_WAVES = 1_500_000, 6

# Smaller buckets have so few pairs per line that pivots and representatives would save no work.
_LARGE_BUCKET_MIN_SIZE = 6

# Lines count as close (likely to match) if their SimHashes are within this fraction of the maximum Hamming distance.
_CLOSE_DISTANCE_RATIO = 2 / 3

# Lines that share a pivot are binned into rings by distance from it, and each ring is split into cells of these sizes.
_RINGS, _MIN_CELL, _LINES_PER_CELL = 3, 3, 128

_PAIRS_PER_TASK, _TEXTS_PER_TASK = 20_000, 5_000

# A single sum counts seven hash bits at once by packing the counters into nine-bit lanes.
_LANES, _LANE_BITS = 7, 9
_MAX_VOTES = 2**_LANE_BITS - 1

# Lines are first compared piecewise. Each piece is aligned by searching near its offset for its prefix (the landmark).
_PIECE, _LANDMARK = 48, 12

# Unrelated texts exceed a distance limit within this many characters per allowed edit. Prefixes or suffixes that share
# more than this fraction of their landmarks rarely do.
_END_SPAN, _ALIKE_SHARE = 1.5, 0.25

# Above this distance limit, counting this many distinct characters is cheaper than comparing a prefix or suffix.
_CHEAP_LIMIT, _COUNTED = 256, 32

# This edit distance is bundled with Spark and is three times as fast as `levenshtein`. It takes no threshold, so it is
# only preferred up to this many characters per allowed edit.
_QUICK_METHOD = ("org.apache.commons.lang.StringUtils", "getLevenshteinDistance")
_QUICK_SPAN = 6

_PLACE_BYTES, _ID_BYTES, _KEY_BYTES = 4, 16, 32


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    n_blocks: int = 5,
    block_bits: int = 35,
    n_anchors: int = 16,
    anchor_chars: int = 16,
) -> DataFrame:
    """Deduplicate lines in `docs(doc_id, text, ...)`, keeping one occurrence per connected group of similar lines.

    Lines are split on `\\n` and compared in lowercase, without punctuation or extra spaces. Edit similarity is
    1 - Levenshtein distance / longer length. The occurrence with the smallest id, then the earliest position,
    is kept verbatim. Adds or replaces `n_removed_lines`; other columns are unchanged.

    Lines without a letter or digit are always kept. Null text stays null, text that loses all its lines becomes
    empty, and null ids sort last. Rows with the same id and text count as one document and get the same result.
    Empty input returns no rows. Unrelated lines collide on a block with probability about 0.56 ** block_bits,
    so increase `block_bits` (a multiple of 7, up to 63) by 7 and `anchor_chars` by 4 for each 50x growth beyond
    10^7 lines. A pair with a fraction s of its shingles intact shares no anchor with probability about
    (1 - s) ** n_anchors, so increase `n_anchors` along with `anchor_chars`, or when most words contain a typo.
    """
    if (
        block_bits % _LANES
        or not 0 < block_bits <= 63
        or n_blocks < 1
        or not 0 < min_similarity <= 1
    ):
        raise ValueError(
            "block_bits must be a multiple of 7 up to 63, n_blocks positive and min_similarity in (0, 1]"
        )
    if n_anchors < 1 or anchor_chars < 1:
        raise ValueError("n_anchors and anchor_chars must be positive")
    rows = docs.select(*row_id_columns(), F.struct("*").alias("row"))
    with Workspace(docs.sparkSession, PARQUET_CODEC) as compressed_workspace, Workspace(
        docs.sparkSession
    ) as workspace:
        occurrences = compressed_workspace.store(_extract_line_occurrences(rows))
        lines = occurrences.rows.select("line_id", "line").dropDuplicates(["line_id"])
        anchors = lines.select(
            "line_id",
            _anchor_hashes(F.col("line"), n_anchors, anchor_chars).alias("anchors"),
        )
        signatures = simhash_blocks(lines, n_blocks, block_bits, min_similarity).join(
            anchors, "line_id"
        )
        max_hamming = _max_hamming_distance(n_blocks * block_bits, min_similarity)
        groups = _find_fuzzy_groups(
            signatures,
            occurrences.rows,
            n_blocks,
            max_hamming,
            min_similarity,
            workspace,
        )
        removals = materialize(
            _find_duplicate_positions(occurrences.rows.drop("line"), groups, workspace)
        )
    removal_bytes = 2 * _KEY_BYTES + _PLACE_BYTES * occurrences.n_rows // max(
        removals.n_rows, 1
    )
    joined = rows.join(removals.lookup(removal_bytes), ["owner", "version"], "left")
    deduped_text = let(F.split("row.text", "\n"), _concat_retained_lines)
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(deduped_text)
    col_names = [name for name in docs.columns if name.lower() != "n_removed_lines"]
    columns = [
        text.alias(name) if name.lower() == "text" else f"row.{quote_identifier(name)}"
        for name in col_names
    ]
    return joined.select(
        *columns, F.expr("nvl(array_size(removed), 0) as n_removed_lines")
    )


def normalize_line(line: Column) -> Column:
    """Lowercase the line, strip punctuation and collapse whitespace to single spaces."""
    text = F.regexp_replace(
        F.replace(F.replace(F.lower(line), F.lit("\t"), F.lit(" ")), F.lit("\r")),
        r"\p{P}",
        "",
    )
    return F.trim(
        F.when(text.contains("  "), F.regexp_replace(text, " +", " ")).otherwise(text)
    )


def simhash_blocks(
    lines: DataFrame, n_blocks: int, block_bits: int, min_similarity: float = 0.8
) -> DataFrame:
    """Return `line_id`, `length` and `blocks`. Each bit of block i is a majority vote of words outside segment i."""
    shifts = range(block_bits // _LANES)
    lane_mask = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
    hashes = [
        f"if(stretch = {block}, 0, xxhash64(word, {block})) as hash_{block}"
        for block in range(n_blocks)
    ]
    features = _extract_simhash_features(lines, n_blocks, min_similarity).selectExpr(
        "*", *hashes
    )
    word_counts = [
        F.expr(f"sum(int(stretch != {block})) as n_voters_{block}")
        for block in range(n_blocks)
    ]
    bit_counts = [
        F.expr(
            f"sum(shiftright(hash_{block}, {shift}) & {lane_mask}) as votes_{block}_{shift}"
        )
        for block in range(n_blocks)
        for shift in shifts
    ]

    def majority_bits(block: int) -> Column:
        # Adding this bias carries into a lane's top bit if and only if its count is a majority.
        bias = f"({_MAX_VOTES // 2} - n_voters_{block} div 2) * {lane_mask}"
        bits = [
            f"shiftright(votes_{block}_{shift} + {bias}, {_LANE_BITS - 1}) & {lane_mask}"
            for shift in shifts
        ]
        return F.expr(
            " | ".join(
                f"shiftleft({lanes}, {shift})" for shift, lanes in enumerate(bits)
            )
        )

    counts = features.groupBy("line_id", "length").agg(*word_counts, *bit_counts)
    return counts.select(
        "line_id",
        "length",
        F.array(*map(majority_bits, range(n_blocks))).alias("blocks"),
    )


def _extract_simhash_features(
    lines: DataFrame, n_blocks: int, min_similarity: float
) -> DataFrame:
    """Hash each distinct `word` of a line and assign it to one of the line's equal-sized segments (`stretch`).

    A segment covers at most the fraction of a line that may differ between matches. A word that is too long for that
    fraction, or is the only word, gets no segment (-1), so different values after a common label do not skew a bucket.
    Above 511 distinct words, only those with the smallest hashes are used, in hash order rather than line order.
    """
    n_segments = max(n_blocks, math.ceil(1 / (1 - min_similarity + 1e-9)))

    def hash_word(word: Column) -> Column:
        """Hash the word, setting the lowest bit if its length is within the allowed edit distance."""
        return F.shiftleft(F.xxhash64(word), 1).bitwiseOR(
            (F.length(word) <= F.col("allowed")).cast("long")
        )

    def sample_by_hash(words: Column) -> Column:
        by_hash = F.sort_array(
            F.transform(
                words, lambda word: F.struct(hash_word(word), word.alias("word"))
            )
        )
        return F.slice(by_hash["word"], 1, _MAX_VOTES)

    distinct_words = F.array_distinct(F.split("line", " ")).alias("words")
    sampled_words = F.when(
        F.size("words") > _MAX_VOTES, sample_by_hash(F.col("words"))
    ).otherwise(F.col("words"))
    words = (
        with_struct_fields(
            lines, F.struct(F.length("line").alias("length"), distinct_words)
        )
        .withColumn("allowed", _max_edit_distance(F.col("length"), min_similarity))
        .select("line_id", "length", "allowed", sampled_words.alias("words"))
        .selectExpr("line_id", "length", "allowed", "words", "size(words) as n_words")
        .selectExpr(
            "line_id",
            "length",
            "allowed",
            "n_words",
            "posexplode_outer(words) as (place, word)",
        )
        .withColumn("word", hash_word(F.col("word")))
    )
    segment = f"if(n_words > 1 and word & 1 = 1, place * {n_segments}L div n_words, -1) as stretch"
    return words.selectExpr("line_id", "length", "word", segment)


def _extract_line_occurrences(df: DataFrame) -> DataFrame:
    raw = df.select(
        "owner",
        "version",
        F.posexplode(F.split("row.text", "\n")).alias("place", "raw"),
    )
    lines = allow_skew_split(
        raw.select(
            "owner", "version", "place", normalize_line(F.col("raw")).alias("line")
        )
    )
    return lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn(
        "line_id", F.xxhash64("line")
    )


def _anchor_hashes(line: Column, n_anchors: int, anchor_chars: int) -> Column:
    """Return the smallest hashes of the line's `anchor_chars`-character shingles that start at a word."""
    shingles = F.regexp_extract_all(
        F.concat(F.lit(" "), line, F.lit(" ")),
        F.lit(f"(?s) (?=(.{{{anchor_chars}}}))"),
        1,
    )
    return F.slice(
        F.sort_array(F.array_distinct(F.transform(shingles, lambda x: F.xxhash64(x)))),
        1,
        n_anchors,
    )


def _find_fuzzy_groups(
    signatures: DataFrame,
    occurrences: DataFrame,
    n_blocks: int,
    max_hamming: int,
    min_similarity: float,
    workspace: Workspace,
) -> MaterializedTable:
    """Return a connected component `label` for each `node` (line id) that has a near duplicate.

    A bucket holds the lines that share a block or anchor. Each line in a large bucket is first compared with one close
    pivot of similar length. Each group is then compared with the largest groups through one representative per length
    class, which merges large clusters of near duplicates in linear time. Finally, all remaining cross-group pairs are
    resolved, so the result is identical to comparing every candidate pair.
    """
    spark = occurrences.sparkSession
    hamming = _hamming_distance(n_blocks)
    is_candidate = (hamming <= max_hamming) | _shares_block(n_blocks)
    is_close = hamming <= max_hamming * _CLOSE_DISTANCE_RATIO

    def split_by_bucket_size(members: DataFrame) -> list[MaterializedTable]:
        pairs = _find_small_bucket_pairs(members, is_candidate, min_similarity)
        return run_concurrently(
            spark,
            lambda: workspace.store(_get_large_bucket_members(members)),
            lambda: workspace.store(pairs),
        )

    with Workspace(spark) as scratch:
        signature_table = scratch.store(signatures)
        large_bucket_waves, small_bucket_pairs = zip(
            *map(split_by_bucket_size, _iter_bucket_members(signature_table, n_blocks))
        )
    large_buckets = _union_tables(large_bucket_waves)
    large_bucket_waves = (
        [wave.rows for wave in large_bucket_waves if wave.n_rows]
        if large_buckets.n_rows > 2 * LINES_PER_WAVE
        else [large_buckets.rows]
    )
    wave_size = max(LINES_PER_WAVE, signature_table.n_rows // _MAX_WAVES) // 2
    empty_links = MaterializedTable(
        spark.range(0).selectExpr("id as left", "id as right", "0 as distance"), 0
    )
    distance = _link_distance(F.col("left_line"), F.col("right_line"), min_similarity)

    def select_best_pairs(pairs: DataFrame) -> DataFrame:
        """Keep the pair with the lowest `rank` per `purpose`, a key that identifies a line or a pair of groups."""
        best = pairs.groupBy("purpose").agg(
            F.expr("min(struct(rank, left, right)) as pair")
        )
        return best.select("purpose", "pair.*")

    def rank_pivot_pairs(members: DataFrame) -> DataFrame:
        return _find_pivot_pairs(members, is_close).withColumns(
            {"purpose": F.col("left"), "rank": F.col("right")}
        )

    def rank_representative_pairs(members: DataFrame) -> DataFrame:
        return _find_representative_pairs(
            _with_group_labels(members, groups), is_close
        ).withColumn("rank", hamming)

    def verify_candidates(
        candidates: list[DataFrame], deduplicate: Callable
    ) -> MaterializedTable:
        with Workspace(spark) as staging:
            parts = [staging.store(deduplicate(wave)) for wave in candidates]
            pairs = (
                staging.store(deduplicate(union_all(part.rows for part in parts)))
                if len(parts) > 1
                else parts[0]
            )
            if not pairs.n_rows:
                return empty_links
            texts = _lookup_line_texts(
                pairs.rows.selectExpr("explode(array(left, right)) as line_id"),
                occurrences,
                staging,
            )
            return workspace.store(
                _measured(pairs, texts, wave_size, distance, staging)
            )

    def find_small_bucket_links() -> MaterializedTable:
        return verify_candidates(
            [_filter_cross_group_pairs(_union_tables(small_bucket_pairs).rows, groups)],
            lambda pairs: pairs.distinct(),
        )

    def find_large_bucket_links() -> MaterializedTable:
        with Workspace(spark) as staging:
            waves = (_with_group_labels(wave, groups) for wave in large_bucket_waves)
            members = _union_tables(
                [
                    _find_cross_group_candidates(
                        wave, is_candidate, min_similarity, staging
                    )
                    for wave in waves
                ]
            )
            if not members.n_rows:
                return empty_links
            hashes = members.rows.select("line_id", "length", "blocks").distinct()
            lines = staging.store(
                _assign_cells(members.rows, hashes, pivot_links, min_similarity)
            ).rows
            texts = _lookup_line_texts(
                lines.select("line_id").union(lines.select("pivot")),
                occurrences,
                staging,
            )
            cell_pairs = _find_candidate_cell_pairs(
                staging.store(_summarize_cells(lines, texts)),
                is_candidate,
                min_similarity,
                wave_size,
                staging,
            )
            links = _find_cell_links(
                cell_pairs,
                lines.join(texts, "line_id"),
                is_candidate,
                min_similarity,
                wave_size,
                staging,
            )
            return _union_tables([workspace.store(wave) for wave in links])

    groups = MaterializedTable(
        spark.range(0).selectExpr("id as node", "id as label"), 0
    )
    if not large_buckets.n_rows:
        return _merge_groups(groups, find_small_bucket_links(), workspace)
    pivot_links = verify_candidates(
        [rank_pivot_pairs(wave) for wave in large_bucket_waves], select_best_pairs
    )
    groups = _merge_groups(groups, pivot_links, workspace)
    groups = _merge_groups(
        groups,
        verify_candidates(
            [rank_representative_pairs(wave) for wave in large_bucket_waves],
            select_best_pairs,
        ),
        workspace,
    )
    return _merge_groups(
        groups,
        _union_tables(
            run_concurrently(spark, find_large_bucket_links, find_small_bucket_links)
        ),
        workspace,
    )


def _union_tables(parts: Sequence[MaterializedTable]) -> MaterializedTable:
    return MaterializedTable(
        union_all(part.rows.select(*parts[0].rows.columns) for part in parts),
        sum(p.n_rows for p in parts),
    )


def _iter_bucket_members(
    signatures: MaterializedTable, n_blocks: int
) -> Iterator[DataFrame]:
    """Yield the members of every bucket with more than one line, with their `blocks` and the bucket `size`.

    A line's bucket keys take more space than its text, so a large corpus is processed in several waves.
    Each yielded DataFrame is only valid until the next one is requested.
    """
    block_keys = F.array(
        *(F.expr(f"xxhash64({block}, blocks[{block}])") for block in range(n_blocks))
    )
    members = signatures.rows.withColumn(
        "bucket", F.explode(F.concat(block_keys, "anchors"))
    ).drop("anchors")
    n_waves = min(partition_count(signatures.n_rows, LINES_PER_WAVE), _MAX_WAVES)
    for wave in range(n_waves):
        with Workspace(members.sparkSession) as scratch:
            wave_members = members.filter(F.pmod("bucket", F.lit(n_waves)) == wave)
            bucket_sizes = scratch.store(
                wave_members.groupBy("bucket")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            yield scratch.store(
                wave_members.join(bucket_sizes.lookup(_KEY_BYTES), "bucket")
            ).rows


def _get_large_bucket_members(members: DataFrame) -> DataFrame:
    return (
        members.filter(F.col("size") >= _LARGE_BUCKET_MIN_SIZE)
        .drop("size")
        .withColumn("length_class", F.floor(F.log(1.1, "length")))
    )


def _get_first_lines(members: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and return the member count `n`, the smallest `line_id` and that line's `blocks`."""
    first_line_aggs = F.expr("min(line_id) as line_id"), F.expr(
        "min_by(blocks, line_id) as blocks"
    )
    return members.groupBy(*keys).agg(F.count("*").alias("n"), *first_line_aggs)


def _find_pivot_pairs(members: DataFrame, is_close: Column) -> DataFrame:
    """Pair each line (`left`) with each close pivot (`right`), the first line of its length class in a bucket."""
    keys = ["bucket", "length_class"]
    pivots = allow_skew_split(_get_first_lines(members, *keys).filter("n > 1"))
    return _join_line_pairs(
        members,
        pivots,
        _keys_match(*keys) & F.expr("left_line_id != right_line_id") & is_close,
    )


def _with_group_labels(members: DataFrame, groups: MaterializedTable) -> DataFrame:
    joined = members.join(groups.lookup(LABEL_BYTES), F.expr("line_id = node"), "left")
    return joined.selectExpr(*members.columns, "nvl(label, line_id) as label")


def _find_representative_pairs(members: DataFrame, is_close: Column) -> DataFrame:
    """Pair each group's first line per bucket and length class with close ones of the largest similar-length groups."""
    keys = ["bucket", "length_class"]
    representatives = _get_first_lines(members, *keys, "label")
    largest = (
        representatives.filter("n > 1")
        .groupBy(*keys)
        .agg(F.expr("max(struct(n, label, line_id, blocks)) as largest"))
    )
    adjacent_classes = F.expr(
        "explode(sequence(length_class - 1, length_class + 1)) as length_class"
    )
    join_condition = _keys_match(*keys) & F.expr("left_label != right_label") & is_close
    pairs = _join_line_pairs(
        allow_skew_split(representatives),
        largest.select("bucket", "largest.*", adjacent_classes),
        join_condition,
    )
    return pairs.withColumn("purpose", F.expr("left_label ^ right_label"))


def _merge_groups(
    groups: MaterializedTable, links: MaterializedTable, workspace: Workspace
) -> MaterializedTable:
    """Merge the `groups` connected by new `links`. Connected components runs only on the graph of group labels."""
    if not links.n_rows:
        return groups
    if not groups.n_rows:
        return label_components(links.rows, workspace)
    edges = links.rows
    for end in ("left", "right"):
        edges = _with_group_labels(
            edges.withColumnRenamed(end, "line_id"), groups
        ).drop("line_id")
        edges = edges.withColumnRenamed("label", end)
    components = label_components(edges, workspace)
    label_mapping = components.lookup(LABEL_BYTES).selectExpr(
        "node as label", "label as final"
    )
    relabeled = groups.rows.join(label_mapping, "label", "left").selectExpr(
        "node", "nvl(final, label) as label"
    )
    return workspace.store(relabeled.union(components.rows).distinct())


def _find_small_bucket_pairs(
    members: DataFrame, is_candidate: Column, min_similarity: float
) -> DataFrame:
    """Return the candidate pairs that share a small bucket and pass the length filter."""
    small_buckets = members.filter(F.col("size") < _LARGE_BUCKET_MIN_SIZE)
    join_condition = (
        _keys_match("bucket")
        & F.expr("left_line_id < right_line_id")
        & _passes_length_filter(min_similarity)
        & is_candidate
    )
    return (
        _join_line_pairs(small_buckets, small_buckets, join_condition)
        .select("left", "right")
        .distinct()
    )


def _filter_cross_group_pairs(pairs: DataFrame, groups: MaterializedTable) -> DataFrame:
    """Keep only the pairs whose lines are in different groups."""
    for end in ("left", "right"):
        pairs = _with_group_labels(
            pairs.withColumn("line_id", F.col(end)), groups
        ).withColumnRenamed("label", f"{end}_label")
    return pairs.filter("left_label != right_label").select("left", "right")


def _join_line_pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Join lines into pairs on `condition`, with their ids in the `left` and `right` columns."""
    pairs = _prefix_columns(left, "left").join(
        _prefix_columns(right, "right"), condition
    )
    return pairs.withColumnsRenamed({"left_line_id": "left", "right_line_id": "right"})


def _prefix_columns(df: DataFrame, end: str) -> DataFrame:
    """Prefix every column name with `end`, the side of the join."""
    return df.toDF(*(f"{end}_{name}" for name in df.columns))


def _keys_match(*keys: str) -> Column:
    return F.expr(" and ".join(f"left_{key} = right_{key}" for key in keys))


def _passes_length_filter(min_similarity: float) -> Column:
    max_edits = _max_edit_distance(
        F.greatest("left_length", "right_length"), min_similarity
    )
    return F.expr("abs(left_length - right_length)") <= max_edits


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-group bucket with its `largest` group, the count of other members and its shard count."""
    group_sizes = members.groupBy("bucket", "label").count()
    buckets = group_sizes.groupBy("bucket").agg(
        F.max_by("label", "count").alias("largest"),
        F.expr("sum(count) - max(count) as n_probes"),
        F.ceil(F.sum("count") / LINES_PER_SHARD).alias("n_shards"),
    )
    return buckets.filter("n_probes > 0")


def _prepare_sharded_join(
    members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Return probes (members outside the largest group) replicated per shard, sharded members and a pair filter."""
    probes = members.filter("label != largest").withColumn(
        "shard", F.expr("explode(sequence(0L, n_shards - 1))")
    )
    shards = members.withColumn("shard", F.pmod(key, "n_shards"))
    is_cross_group = F.expr("right_label = right_largest or left_label < right_label")
    return (
        _prefix_columns(probes, "left"),
        _prefix_columns(shards, "right"),
        is_cross_group,
    )


def _find_cross_group_candidates(
    members: DataFrame,
    is_candidate: Column,
    min_similarity: float,
    workspace: Workspace,
) -> MaterializedTable:
    """Return the members with a candidate from another group in their bucket. Only these need a text lookup."""
    columns = ["line_id", "label", "bucket", "length", "blocks"]
    with Workspace(members.sparkSession) as scratch:
        buckets = scratch.store(_find_multi_group_buckets(members)).lookup(LABEL_BYTES)
        probes, shards, is_cross_group = _prepare_sharded_join(
            members.select(*columns).join(buckets, "bucket"), "line_id"
        )
        join_condition = (
            _keys_match("bucket", "shard")
            & is_cross_group
            & _passes_length_filter(min_similarity)
            & is_candidate
        )
        left_matches = probes.join(shards, join_condition, "left_semi").select(
            *(f"left_{name}" for name in columns)
        )
        right_matches = shards.join(probes, join_condition, "left_semi").select(
            *(f"right_{name}" for name in columns)
        )
        return workspace.store(
            left_matches.union(right_matches).toDF(*columns).distinct()
        )


def _assign_cells(
    members: DataFrame,
    signatures: DataFrame,
    pivot_links: MaterializedTable,
    min_similarity: float,
) -> DataFrame:
    """Return each line's hashes, `buckets`, `cell` and `radius`, an upper bound on its distance to the cell's `pivot`.

    A cell is a small set of lines from one group at a similar distance from one pivot. Other lines get singleton cells.
    """
    lines = (
        members.groupBy("line_id", "label")
        .agg(F.collect_set("bucket").alias("buckets"))
        .join(signatures, "line_id")
    )
    lines = lines.join(
        pivot_links.lookup(LABEL_BYTES).toDF("line_id", "pivot", "radius"),
        "line_id",
        "left",
    )
    ring = F.floor(
        _RINGS
        * F.expr("nvl(radius, -1)")
        / (_max_edit_distance(F.col("length"), min_similarity) + 1)
    )
    lines = lines.withColumn("ring", F.xxhash64(F.coalesce("pivot", "line_id"), ring))
    ring_sizes = lines.groupBy("ring").count().filter(F.col("count") >= _MIN_CELL)
    return lines.join(allow_skew_split(ring_sizes), "ring", "left").selectExpr(
        *("line_id", "label", "buckets", "length", "blocks"),
        f"nvl2(count, xxhash64(ring, pmod(line_id, ceil(count / {_LINES_PER_CELL}))), line_id) as cell",
        "nvl2(count, pivot, line_id) as pivot",
        "nvl2(count, radius, 0) as radius",
    )


def _summarize_cells(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Aggregate each cell's length range, maximum `radius` and `buckets`, and attach its pivot's text as `line`."""
    cells = lines.groupBy("cell", "label", F.col("pivot").alias("line_id")).agg(
        F.count("*").alias("n_lines"),
        F.max("radius").alias("radius"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.min("blocks").alias("blocks"),
        F.array_distinct(F.flatten(F.collect_list("buckets"))).alias("buckets"),
    )
    return cells.join(texts, "line_id").drop("line_id")


def _find_candidate_cell_pairs(
    cells: MaterializedTable,
    is_candidate: Column,
    min_similarity: float,
    wave_size: int,
    workspace: Workspace,
) -> MaterializedTable:
    """Pair each `cell` with every `host`, a cell with at least as many lines, that may contain a match.

    By the triangle inequality, two lines cannot match if their pivots are further apart than the allowed distance plus
    both radii. Cells are compared right after the join, in only one of their shared buckets. Each text is thus shuffled
    once per shard rather than once per pair, and pruned pairs are never shuffled or stored. Two lines that are their
    own pivots need no further verification: `is_link` marks the groups `label` and `host_label` as linked.
    """
    members = cells.rows.withColumn("bucket", F.explode("buckets"))
    buckets = workspace.store(_find_multi_group_buckets(members))
    n_rows = buckets.rows.selectExpr("nvl(sum(n_probes * (n_shards + 1)), 0)").first()[
        0
    ]
    probes, shards, is_cross_group = _prepare_sharded_join(
        members.join(buckets.lookup(LABEL_BYTES), "bucket"), "cell"
    )

    max_edits = _max_edit_distance(
        F.greatest("left_longest", "right_longest"), min_similarity
    )
    lengths_compatible = (
        F.expr("greatest(left_shortest - right_longest, right_shortest - left_longest)")
        <= max_edits
    )
    could_link = (
        is_cross_group
        & lengths_compatible
        & (F.expr("left_n_lines + right_n_lines > 2") | is_candidate)
    )
    # The probe side of a cell pair varies between buckets, so the bucket choice must be symmetric.
    comparison_bucket = let(
        F.sort_array(F.array_intersect("left_buckets", "right_buckets")),
        lambda shared: shared[
            F.pmod(F.expr("hash(left_cell ^ right_cell)"), F.size(shared))
        ],
    )
    max_pivot_distance = max_edits + F.col("left_radius") + F.col("right_radius")
    join_condition = could_link & (comparison_bucket == F.col("left_bucket"))
    is_near = _is_within(max_pivot_distance)
    cell_structs = [
        f"struct({end}_n_lines as n_lines, {end}_cell as cell, {end}_label as label)"
        for end in ("left", "right")
    ]
    smaller = F.least(*map(F.expr, cell_structs)).alias("guest")
    larger = F.greatest(*map(F.expr, cell_structs)).alias("host")
    is_link = F.expr(
        "left_n_lines + right_n_lines = 2 and left_radius + right_radius = 0 as is_link"
    )
    columns = "guest.*", "host.cell as host", "host.label as host_label", "is_link"
    waves = (
        pairs.filter(is_near)
        for pairs in _join_in_waves(
            probes, shards, ["bucket", "shard"], join_condition, n_rows, wave_size
        )
    )
    return _union_tables(
        [
            workspace.store(pairs.select(smaller, larger, is_link).selectExpr(*columns))
            for pairs in waves
        ]
    )


def _find_cell_links(
    cell_pairs: MaterializedTable,
    lines: DataFrame,
    is_candidate: Column,
    min_similarity: float,
    wave_size: int,
    workspace: Workspace,
) -> list[DataFrame]:
    """Return the links between the groups of `cell_pairs`, in waves. Only unconfirmed pairs are compared."""
    confirmed = (
        cell_pairs.rows.filter("is_link")
        .selectExpr("label as left", "host_label as right")
        .distinct()
    )
    unconfirmed = cell_pairs.rows.filter("not is_link").drop("label")
    n_pairs, n_rows = unconfirmed.selectExpr("count(*)", "sum(n_lines + 1)").first()
    if not n_pairs:
        return [confirmed]
    cell_ids = MaterializedTable(
        unconfirmed.select("cell").union(unconfirmed.select("host")).distinct(),
        2 * n_pairs,
    )
    lines = workspace.store(
        lines.join(cell_ids.lookup(_ID_BYTES), "cell", "left_semi")
    ).rows
    probes = _prefix_columns(
        unconfirmed.join(lines, "cell").withColumn("cell", F.col("host")), "left"
    )

    could_link = (
        _passes_length_filter(min_similarity)
        & is_candidate
        & F.arrays_overlap("left_buckets", "right_buckets")
    )
    is_link = _is_within(
        _max_edit_distance(F.greatest("left_length", "right_length"), min_similarity)
    )
    waves = _join_in_waves(
        probes, _prefix_columns(lines, "right"), ["cell"], could_link, n_rows, wave_size
    )
    link_columns = "left_label as left", "right_label as right"
    return [
        confirmed,
        *(
            pairs.filter(is_link).selectExpr(*link_columns).distinct()
            for pairs in waves
        ),
    ]


def _join_in_waves(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    condition: Column,
    n_rows: int,
    wave_size: int,
) -> list[DataFrame]:
    """Split a join of about `n_rows` rows into waves, partitioned for the cost of the downstream text comparisons.

    Downstream filters are not pushed into the join, so they only run on pairs that pass the cheap `condition`.
    """
    n_waves = partition_count(n_rows, wave_size)
    n_tasks = partition_count(
        n_rows // n_waves,
        _TEXTS_PER_TASK,
        2 * left.sparkSession.sparkContext.defaultParallelism,
    )

    def select_wave(df: DataFrame, end: str, wave: int) -> DataFrame:
        join_keys = [f"{end}_{key}" for key in keys]
        return df.filter(
            F.pmod(F.xxhash64(*join_keys), F.lit(n_waves)) == wave
        ).repartition(n_tasks, *join_keys)

    join_condition = _keys_match(*keys) & condition
    return [
        allow_skew_split(
            select_wave(left, "left", wave).join(
                select_wave(right, "right", wave).hint("merge"), join_condition
            )
        )
        for wave in range(n_waves)
    ]


def _is_within(limit: Column) -> Column:
    """Check whether a pair's lines are at most `limit` edits apart. Used as a pipelined filter on join output."""
    return (
        _edit_distance_upper_bound(F.col("left_line"), F.col("right_line"), limit) >= 0
    )


def _hamming_distance(n_blocks: int) -> Column:
    return F.expr(
        " + ".join(
            f"bit_count(left_blocks[{block}] ^ right_blocks[{block}])"
            for block in range(n_blocks)
        )
    )


def _shares_block(n_blocks: int) -> Column:
    return F.expr(
        " or ".join(
            f"left_blocks[{block}] = right_blocks[{block}]" for block in range(n_blocks)
        )
    )


def _max_hamming_distance(n_bits: int, min_similarity: float) -> int:
    """Return the mean SimHash Hamming distance plus three standard deviations for lines at the similarity threshold.

    A replaced word keeps its space and some letters, so the fraction of changed words can be 1.5x that of characters.
    Each bit differs with probability theta / pi, where theta is the angle between the word sets (Charikar, STOC 2002).
    """
    flip_prob = math.acos(max(0, 1 - 1.5 * (1 - min_similarity))) / math.pi
    return math.ceil(
        n_bits * flip_prob + 3 * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
    )


def _max_edit_distance(max_length: Column, min_similarity: float) -> Column:
    return F.floor(max_length * (1 - min_similarity) + 1e-9).cast("int")


def _lookup_line_texts(
    line_ids: DataFrame, occurrences: DataFrame, workspace: Workspace
) -> DataFrame:
    distinct_ids = workspace.store(line_ids.distinct())
    matched = occurrences.join(distinct_ids.lookup(_ID_BYTES), "line_id", "left_semi")
    return workspace.store(
        matched.select("line_id", "line").dropDuplicates(["line_id"])
    ).rows


def _measured(
    pairs: MaterializedTable,
    texts: DataFrame,
    wave_size: int,
    distance: Column,
    workspace: Workspace,
) -> DataFrame:
    """Return the pairs with a non-negative `distance`. Only one wave of pairs with their texts is on disk at a time."""
    n_waves = partition_count(pairs.n_rows, wave_size)
    waves = []
    # Pairs are small but CPU-heavy, so partitioning by shuffle size would create too few tasks.
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = partition_count(pairs.n_rows // n_waves, _PAIRS_PER_TASK, n_cores)
    for wave in range(n_waves):
        wave_pairs = pairs.rows.filter(
            F.pmod(F.xxhash64("left", "right"), F.lit(n_waves)) == wave
        )
        for end in ("left", "right"):
            wave_pairs = wave_pairs.join(
                texts.selectExpr(f"line_id as {end}", f"line as {end}_line"), end
            )
        scored = with_struct_fields(
            wave_pairs.repartition(n_tasks, "left", "right"),
            F.struct(distance.alias("distance")),
        )
        waves.append(
            workspace.store(
                scored.filter("distance >= 0").select("left", "right", "distance")
            ).rows
        )
    return union_all(waves)


def _link_distance(left: Column, right: Column, min_similarity: float) -> Column:
    """Return an upper bound on the edit distance if the lines meet `min_similarity`, otherwise -1."""
    return _edit_distance_upper_bound(
        left,
        right,
        _max_edit_distance(F.greatest(F.length(left), F.length(right)), min_similarity),
    )


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two lines meet `min_similarity`. For `select` and `where`; Spark rejects it as a join condition."""
    return _link_distance(left, right, min_similarity) >= 0


def _edit_distance_upper_bound(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Return an upper bound on the edit distance if the lines are at most `max_edits` apart, otherwise -1.

    The exact distance takes quadratic time, so common prefixes and suffixes, which do not affect it, are stripped,
    cheap lower and upper bounds are tried first, and the computation stops once it exceeds the limit.
    """

    def compute_within_limit(limit: Column) -> Column:
        def bound_or_else(estimate: Column, fallback: Column) -> Column:
            return let(
                estimate,
                lambda bound: F.when(bound <= limit, bound).otherwise(fallback),
            )

        def compute_bound(stripped: Column) -> Column:
            sides = stripped[0], stripped[1]
            exceeds_limit = (
                (limit > _CHEAP_LIMIT) & (_bag_distance(*sides) > limit)
            ) | _affix_distance_exceeds(*sides, limit)
            exact = F.pmod(_distance_up_to(*sides, limit) + 1, limit + 2) - 1
            upper_bound = bound_or_else(
                _wordwise_distance(*sides),
                bound_or_else(_piecewise_distance(*sides, limit), exact),
            )
            return F.when(exceeds_limit, -1).otherwise(upper_bound)

        without_prefix = let(
            F.array(left, right),
            lambda pair: _strip_common_affix(pair, F.startswith, F.left, F.right),
        )
        return let(
            let(
                without_prefix,
                lambda pair: _strip_common_affix(pair, F.endswith, F.right, F.left),
            ),
            compute_bound,
        )

    return let(max_edits, compute_within_limit)


def _bag_distance(left: Column, right: Column) -> Column:
    """Return a lower bound on the edit distance: each edit removes at most one character and adds at most one.

    Characters sampled at regular intervals (mostly frequent ones) are counted individually; the rest share one count.
    """
    sampled_chars = F.regexp_extract_all(
        F.concat(left, right), F.lit(f"(?s)(.).{{0,{_PIECE}}}"), 1
    )
    length_diff = F.length(left) - F.length(right)

    def char_count_diff(char: Column) -> Column:
        left_bytes, right_bytes = (
            F.octet_length(line) - F.octet_length(F.replace(line, char))
            for line in (left, right)
        )
        return ((left_bytes - right_bytes) / F.octet_length(char)).cast("int")

    def compute_bound(diffs: Column) -> Column:
        unsampled_diff = F.aggregate(diffs, length_diff, lambda acc, n: acc - n)
        return (
            F.aggregate(
                diffs,
                F.abs(unsampled_diff) + F.abs(length_diff),
                lambda acc, n: acc + F.abs(n),
            )
            / 2
        )

    return let(
        F.transform(
            F.slice(F.array_distinct(sampled_chars), 1, _COUNTED), char_count_diff
        ),
        compute_bound,
    )


def _affix_distance_exceeds(left: Column, right: Column, limit: Column) -> Column:
    """Check whether the prefixes or suffixes alone prove that the lines are more than `limit` edits apart.

    Trimming equally many characters from the same side of both lines never increases the distance (Ukkonen, "Algorithms
    for Approximate String Matching"). Shared text may overlap either end, so each end that looks dissimilar is checked.
    """
    span = (limit * _END_SPAN).cast("int") + _LANDMARK

    def exceeds_limit(affixes: Column) -> Column:
        positions = F.sequence(
            F.lit(1),
            F.greatest(F.length(affixes[0]) - _LANDMARK, F.lit(1)),
            F.lit(2 * _LANDMARK),
        )
        n_matches = F.size(
            F.filter(
                positions,
                lambda pos: affixes[1].contains(
                    F.substring(affixes[0], pos, _LANDMARK)
                ),
            )
        )
        distance = F.coalesce(
            _fast_edit_distance(affixes[0], affixes[1]),
            F.levenshtein(affixes[0], affixes[1]),
        )
        return (2 * _LANDMARK * n_matches <= _ALIKE_SHARE * span) & (distance > limit)

    def check_both_affixes(n_trimmed: Column) -> Column:
        def check_affix(take_affix: Callable[..., Column]) -> Column:
            return let(
                F.array(
                    *(
                        take_affix(line, F.length(line) - n_trimmed)
                        for line in (left, right)
                    )
                ),
                exceeds_limit,
            )

        return (n_trimmed > 0) & (check_affix(F.left) | check_affix(F.right))

    return let(F.greatest(F.length(left), F.length(right)) - span, check_both_affixes)


def _strip_common_affix(
    pair: Column, has_affix: Callable, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip a common prefix or suffix of at least `_LANDMARK` characters from both strings, using binary search."""

    def is_shared(n_chars: Column) -> Column:
        return has_affix(pair[1], take_affix(pair[0], n_chars))

    def search_and_strip(min_length: Column) -> Column:
        def extend_match(n_shared: Column, power: Column) -> Column:
            candidate_length = F.least(
                n_shared + F.pow(F.lit(2), power).cast("int"), min_length
            )
            return let(
                candidate_length, lambda n: F.when(is_shared(n), n).otherwise(n_shared)
            )

        def strip_affix(n_shared: Column) -> Column:
            return F.transform(
                pair, lambda line: take_remainder(line, F.length(line) - n_shared)
            )

        return F.aggregate(
            F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend_match,
            strip_affix,
        )

    min_length = F.least(F.length(pair[0]), F.length(pair[1]))
    return F.when(
        is_shared(F.lit(_LANDMARK)), let(min_length, search_and_strip)
    ).otherwise(pair)


def _distance_up_to(left: Column, right: Column, limit: Column) -> Column:
    """Return the edit distance, capped at `limit` + 1. Short texts skip the threshold, which adds per-step overhead."""
    max_length = F.greatest(F.length(left), F.length(right))
    banded = F.pmod(F.call_function("levenshtein", left, right, limit), limit + 2)
    built_in = F.when(
        max_length <= 2 * limit + _LANDMARK, F.levenshtein(left, right)
    ).otherwise(banded)
    return F.least(
        F.coalesce(
            F.when(max_length <= _QUICK_SPAN * limit, _fast_edit_distance(left, right)),
            built_in,
        ),
        limit + 1,
    )


def _fast_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance from `_QUICK_METHOD`, or null if it is unavailable or would count a character as two."""
    if not _has_java_method(*_QUICK_METHOD):
        return F.lit(None).cast("int")
    combined = F.concat(left, F.lit(" "), right)
    is_bmp_only = F.is_valid_utf8(combined) & (
        F.octet_length(F.encode(combined, "UTF-16BE")) == 2 * F.length(combined)
    )
    return F.when(
        is_bmp_only, F.java_method(*map(F.lit, _QUICK_METHOD), left, right).cast("int")
    )


@cache
def _has_java_method(java_class: str, method: str) -> bool:
    try:
        SparkSession.active().range(0).select(
            F.java_method(*map(F.lit, (java_class, method, "", "")))
        )
    except AnalysisException:
        return False
    return True


def _wordwise_distance(left: Column, right: Column) -> Column:
    """Sum the per-word distances to get an upper bound on the edit distance, or null if the word counts differ.

    Runs in linear time and needs no landmarks, so dense typos and repeated words cannot break the alignment.
    """

    def word_distance(left_word: Column, right_word: Column) -> Column:
        max_length = F.greatest(F.length(left_word), F.length(right_word))
        return (
            F.when(left_word == right_word, 0)
            .when(max_length > _PIECE, max_length)
            .otherwise(F.levenshtein(left_word, right_word))
        )

    def sum_distances(words: Column) -> Column:
        total = F.aggregate(
            F.zip_with(words[0], words[1], word_distance),
            F.lit(0),
            lambda acc, n: acc + n,
        )
        return F.when(F.size(words[0]) == F.size(words[1]), total)

    return let(F.array(F.split(left, " "), F.split(right, " ")), sum_distances)


def _piecewise_distance(left: Column, right: Column, limit: Column) -> Column:
    """Return an upper bound on `_distance_up_to` by splitting at shared landmarks and summing per-piece distances."""

    def make_state(left_pos: Column, right_pos: Column, distance: Column) -> Column:
        return F.struct(
            left_pos.alias("left"), right_pos.alias("right"), distance.alias("distance")
        )

    def piece_distance(pieces: Column) -> Column:
        return F.when(pieces[0] == pieces[1], 0).otherwise(
            _distance_up_to(pieces[0], pieces[1], limit)
        )

    def advance_to(state: Column, left_pos: Column, right_pos: Column) -> Column:
        pieces = F.array(
            F.substring(left, state["left"], left_pos - state["left"]),
            F.substring(right, state["right"], right_pos - state["right"]),
        )
        return make_state(
            left_pos, right_pos, state["distance"] + let(pieces, piece_distance)
        )

    def align_landmark(state: Column, pos: Column) -> Column:
        """Match a landmark at the offset predicted by the previous split, or nearby unless it occurs on both sides."""
        landmark = F.substring(left, pos, _LANDMARK)
        gap = pos - state["left"]

        def find_offset(window: Column) -> Column:
            first = F.position(landmark, window)
            ahead = F.position(landmark, window, gap - 1)
            return (
                F.when(ahead.between(1, gap + gap / 4), ahead)
                .when(ahead.isin(0, first), first)
                .otherwise(0)
                - 1
            )

        offset = let(
            F.substring(right, state["right"], 2 * gap + _LANDMARK), find_offset
        )
        next_state = let(
            offset,
            lambda n: F.when(
                n >= 0, advance_to(state, pos, state["right"] + n)
            ).otherwise(state),
        )
        return F.when((gap > 0) & (state["distance"] <= limit), next_state).otherwise(
            state
        )

    def finalize(state: Column) -> Column:
        total = advance_to(state, F.length(left) + 1, F.length(right) + 1)["distance"]
        return F.when(state["distance"] <= limit, total).otherwise(state["distance"])

    positions = F.sequence(
        F.lit(1), F.greatest(F.length(left) - _LANDMARK, F.lit(1)), F.lit(_PIECE)
    )
    return F.aggregate(
        positions, make_state(F.lit(1), F.lit(1), F.lit(0)), align_landmark, finalize
    )


def _find_duplicate_positions(
    occurrences: DataFrame, groups: MaterializedTable, workspace: Workspace
) -> DataFrame:
    """Collect each document's duplicate line positions in `removed`: all but the first occurrence of each group."""
    joined = occurrences.join(
        groups.lookup(LABEL_BYTES), F.expr("line_id = node"), "left"
    )
    labeled = joined.selectExpr(
        "nvl(label, line_id) as label", "struct(owner, version, place) as position"
    )
    group_stats = labeled.groupBy("label").agg(
        F.min("position").alias("first"), F.count("*").alias("count")
    )
    duplicate_groups = workspace.store(group_stats.filter("count > 1").drop("count"))
    duplicates = labeled.join(duplicate_groups.lookup(3 * _KEY_BYTES), "label").filter(
        "position != first"
    )
    return (
        duplicates.select("position.*")
        .groupBy("owner", "version")
        .agg(F.collect_set("place").alias("removed"))
    )


def _concat_retained_lines(lines: Column) -> Column:
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    return F.array_join(F.transform(positions, lambda pos: lines[pos]), "\n")

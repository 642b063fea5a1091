"""Set similarity join that finds senders with similar receiver sets without comparing all pairs.

1. Deduplicate identical receiver sets so that each distinct set is compared only once.
2. Apply prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): similar sets must share one of their
   rarest receivers. High-frequency receivers sort last and so generate no candidates.
3. Compare sets that share a prefix receiver in shards of bounded size, pruning by set size, by the number of
   remaining receivers (the positional filter of Xiao et al., WWW 2008) and by a 64-bit signature.
4. Verify the remaining candidates exactly.

No step produces false negatives, so the result is exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators.joins import allow_skew_split
from chaintally.runtime import materialize

SHARD_SETS = 1000
SHARD_SENDERS = 1000

_RARITY_SLICES = 256


def find_similar_senders(
    transactions: DataFrame, min_receivers: int = 8, min_percent: int = 70
) -> DataFrame:
    """Return sender pairs with at least `min_receivers` receivers each and Jaccard similarity >= `min_percent`."""
    edges = materialize(
        transactions.filter("to_address is not null")
        .select("from_address", "to_address")
        .distinct()
    )
    senders = materialize(_group_senders_by_set(edges, min_receivers))
    distinct_sets = senders.filter("from_address = set_id").select(
        "from_address", "size", "signature"
    )
    members = edges.join(distinct_sets, "from_address").withColumnRenamed(
        "from_address", "set_id"
    )

    candidates = _generate_candidate_pairs(members, min_percent)
    self_pairs = senders.filter("from_address = set_id and copies > 1").selectExpr(
        "set_id as set_a", "set_id as set_b", "size as n_shared", "1d as similarity"
    )
    return _expand_sender_pairs(
        _verify_candidates(candidates, members, min_percent).unionByName(self_pairs),
        senders,
    )


def _group_senders_by_set(edges: DataFrame, min_receivers: int) -> DataFrame:
    """Return each sender with its receiver set's `size`, sender count (`copies`) and lowest sender (`set_id`).

    Sets are identified by an order-independent 128-bit digest, so no set is collected into a single row.
    Each receiver flips one `signature` bit, so Hamming distance never exceeds the symmetric difference size.
    """
    digest_sql = ", ".join(f"bit_xor(xxhash64({seed}, to_address))" for seed in (1, 2))
    digests = edges.groupBy("from_address").agg(
        F.count("*").alias("size"),
        F.expr(f"array({digest_sql}) as digest"),
        F.expr("bit_xor(shiftleft(1L, hash(to_address) & 63)) as signature"),
    )
    digests = digests.filter(F.col("size") >= min_receivers)
    distinct_sets = digests.groupBy("digest").agg(
        F.min("from_address").alias("set_id"), F.count("*").alias("copies")
    )
    return digests.join(allow_skew_split(distinct_sets), "digest").drop("digest")


def _select_prefix_receivers(members: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: enough of its rarest receivers that any similar set must share at least one.

    `room` is the number of receivers in the set that rank at or after the current one.

    Receivers are ordered by `rarity`: a log-scale frequency bucket, then a hash bucket. It has only a few
    thousand distinct values, so each window partition stays small regardless of set size.
    """
    rarity = f"bigint(2 * log2(count(*))) * {_RARITY_SLICES} + pmod(xxhash64(to_address), {_RARITY_SLICES}) as rarity"
    ranked = members.join(
        allow_skew_split(members.groupBy("to_address").agg(F.expr(rarity))),
        "to_address",
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("set_id").orderBy("rarity")
    ) - F.col("count")
    prefix_buckets = (
        ranked.groupBy("set_id", "size", "rarity")
        .count()
        .withColumn("room", F.col("size") - n_preceding)
        .filter(f"room * 100 >= size * {min_percent}")
        .select("set_id", "rarity", "room")
    )
    return ranked.join(allow_skew_split(prefix_buckets), ["set_id", "rarity"]).drop(
        "rarity"
    )


def _generate_candidate_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Return set pairs that share a prefix receiver and whose maximum possible overlap meets the threshold."""
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefixes = materialize(_select_prefix_receivers(members, min_percent))
    set_counts = prefixes.groupBy("to_address").count().filter("count > 1")
    shared = prefixes.join(
        allow_skew_split(
            set_counts.selectExpr("to_address", f"ceil(count / {SHARD_SETS}) as n")
        ),
        "to_address",
    )

    def build_join_side(suffix: str, shard_sql: str) -> DataFrame:
        fields = (
            f"{name} as {name}_{suffix}" for name in ("size", "room", "signature")
        )
        df = shared.selectExpr(
            "to_address", f"{shard_sql} as shard", f"set_id as set_{suffix}", *fields
        )
        return df.repartition(n_partitions, "to_address", "shard")

    max_overlap = "least(room_a, room_b, (size_a + size_b - bit_count(signature_a ^ signature_b)) div 2)"
    return (
        build_join_side("a", "explode(sequence(0L, n - 1))")
        .join(
            build_join_side("b", "pmod(xxhash64(set_id), n)"), ["to_address", "shard"]
        )
        .filter(
            f"{max_overlap} * {100 + min_percent} >= (size_a + size_b) * {min_percent} and set_a < set_b"
        )
        .selectExpr("set_a", "set_b", "size_a + size_b as both_sizes")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep the pairs that meet the similarity threshold."""
    return (
        candidates.join(members.selectExpr("set_id as set_a", "to_address"), "set_a")
        .join(
            members.selectExpr("set_id as set_b", "to_address"),
            ["set_b", "to_address"],
            "left_semi",
        )
        .groupBy("set_a", "set_b", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .filter(f"n_shared * 100 >= (both_sizes - n_shared) * {min_percent}")
        .selectExpr(
            "set_a",
            "set_b",
            "n_shared",
            "n_shared / (both_sizes - n_shared) as similarity",
        )
    )


def _expand_sender_pairs(set_pairs: DataFrame, senders: DataFrame) -> DataFrame:
    """Expand set pairs into sender pairs.

    The final join can have a large fan-out, which adaptive query execution cannot predict. Sets with
    many senders are therefore sharded and distributed across a fixed number of partitions.
    """
    n_partitions = int(senders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = f"ceil(copies / {SHARD_SENDERS})"
    shards = senders.filter("from_address = set_id").selectExpr(
        "set_id as set_b", f"explode(sequence(0L, {n_shards} - 1)) as shard"
    )
    side_b = senders.selectExpr(
        "set_id as set_b",
        f"pmod(xxhash64(from_address), {n_shards}) shard",
        "from_address b",
    )
    return (
        set_pairs.join(shards, "set_b")
        .join(senders.selectExpr("set_id as set_a", "from_address as a"), "set_a")
        .repartition(n_partitions, "set_b", "shard")
        .join(side_b, ["set_b", "shard"])
        .filter("set_a != set_b or a < b")
        .selectExpr(
            "least(a, b) as address_a",
            "greatest(a, b) as address_b",
            "n_shared",
            "similarity",
        )
    )

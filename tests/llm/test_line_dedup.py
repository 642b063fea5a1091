from __future__ import annotations

import random
import threading
from collections import Counter
from itertools import combinations, product

import duckdb
from pyspark.sql import functions as F

from chaintally.llm import line_dedup
from chaintally.llm.line_dedup import are_similar, dedup_lines, simhash_blocks
from chaintally.llm.storage import MaterializedTable, Workspace, run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    connected_components,
    physical_plan,
    random_text,
    uses_python_udf,
)


def reference_blocks(
    spark, lines: list[str], n_blocks: int, block_bits: int
) -> dict[str, list[int]]:
    words = [
        (word, is_short)
        for word in set(" ".join(lines).split(" "))
        for is_short in (False, True)
    ]
    vocab_df = spark.createDataFrame(words, "word string, is_short boolean")
    key = F.expr("shiftleft(xxhash64(word), 1) + int(is_short)")
    hash_array = F.array(
        key, *(F.xxhash64(key, F.lit(block)) for block in range(n_blocks))
    )
    hashes = {
        (word, is_short): values
        for word, is_short, values in vocab_df.select("*", hash_array).collect()
    }
    bits = [
        lane + shift for lane in range(0, 63, 9) for shift in range(block_bits // 7)
    ]

    def compute_block(line: str, block: int) -> int:
        features = [
            (word, 5 * len(word) <= len(line))
            for word in dict.fromkeys(line.split(" "))
        ]
        features = (
            sorted(features, key=hashes.get)[:511] if len(features) > 511 else features
        )
        excluded = {
            feature
            for i, feature in enumerate(features)
            if 5 * i // len(features) == block and feature[1]
        }
        feature_hashes = [
            hashes[feature][1 + block]
            for feature in features
            if feature not in excluded or len(features) == 1
        ]
        return sum(
            1 << bit
            for bit in bits
            if 2 * sum(value >> bit & 1 for value in feature_hashes)
            > len(feature_hashes)
        )

    return {
        line: [compute_block(line, block) for block in range(n_blocks)]
        for line in lines
    }


def test_simhash_blocks_match_bitwise_majority(spark):
    rng = random.Random(11)
    lines = [random_text(rng, n_words) for n_words in (1, 2, 3, 4, 17, 700)]
    result_df = simhash_blocks(
        spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"),
        2,
        63,
    )
    assert {
        lines[row.line_id]: row.blocks for row in result_df.collect()
    } == reference_blocks(spark, lines, 2, 63)


def test_similarity_fast_paths_match_exact_levenshtein(spark):
    rng = random.Random(15)
    lines = [random_text(rng, rng.randint(4, 120)) for _ in range(100)]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, line.count(" ") // 2)))
        for line in lines
    ]
    pairs += [(line, line[rng.randint(0, len(line) // 3) :]) for line in lines]
    pairs += [
        tuple("".join(rng.choices("aaaaé😀", k=rng.randint(1, 9))) for _ in "lr")
        for _ in range(400)
    ]
    exact = F.expr(
        "5 * levenshtein(one, other) <= greatest(length(one), length(other))"
    )
    result_df = spark.createDataFrame(pairs, "one string, other string").select(
        are_similar(F.col("one"), F.col("other"), 0.8), exact
    )
    assert set(map(tuple, result_df.collect())) == {(True, True), (False, False)}


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(12)
    bases = [random_text(rng, 14) for _ in range(6)]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 5))
        for _ in range(240)
    ]
    distinct = sorted(set(lines))
    candidates = list(combinations(distinct, 2))
    query = "SELECT levenshtein(unnest(?), unnest(?))"
    distances = duckdb.execute(
        query, [list(side) for side in zip(*candidates)]
    ).fetchall()
    components = connected_components(
        distinct,
        [
            pair
            for pair, (d,) in zip(candidates, distances)
            if 5 * d <= max(map(len, pair))
        ],
    )
    keep_mask = [not components[line] & set(lines[:i]) for i, line in enumerate(lines)]

    rows = [(start, "\n".join(lines[start : start + 4])) for start in range(0, 240, 4)]
    actual = dedup_lines(
        make_documents(spark, rows), n_blocks=3, block_bits=7
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        start: "\n".join(lines[i] for i in range(start, start + 4) if keep_mask[i])
        for start, _ in rows
    }
    assert 10 < sum(keep_mask) < len(distinct) - 50


def test_keeps_first_occurrence_of_common_line_and_removes_variants(spark):
    rng = random.Random(13)
    common = random_text(rng, 400)
    long_line = random_text(rng, 20_000)
    unique_lines = [random_text(rng, 12) for _ in range(90)]
    variants = [
        common,
        common.upper().replace(" ", ",  "),
        *(apply_random_edits(rng, common, 1) for _ in range(88)),
    ]
    rows = [
        (i, f"{line}\n---\n\n{variant}")
        for i, (line, variant) in enumerate(zip(unique_lines, variants))
    ]
    docs_df = make_documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (
                9100,
                f"{long_line}\n{apply_random_edits(rng, long_line, 3)}\n{long_line}",
            ),
        ],
    )
    result_df = dedup_lines(docs_df)

    expected = [
        (*rows[0], 0),
        *((i, f"{unique_lines[i]}\n---\n", 1) for i in range(1, 90)),
        (9100, long_line, 2),
    ]
    expected += [
        (9005, "", 1) if text == "ONE" else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in result_df.collect()
    ) == Counter(expected)
    assert result_df.columns == [
        *docs_df.columns,
        "n_removed_lines",
    ] and not uses_python_udf(result_df)


def test_detects_single_word_edits_in_short_lines(spark):
    rng = random.Random(14)
    originals = [
        *(random_text(rng, n_words) for n_words in range(9, 60)),
        "Page 3 of 10",
        "Copyright 2019 Some Press",
    ]
    variants = [
        *(apply_random_edits(rng, line, 1) for line in originals[:-2]),
        "Page 4 of 10",
        "Copyright 2024 Some Press",
    ]
    actual = (
        dedup_lines(make_documents(spark, list(enumerate([*originals, *variants]))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*originals, *[""] * len(variants)]


def test_defaults_match_brute_force_on_scattered_edits(spark):
    rng, lines = random.Random(16), []
    # Synthetic lines and edits.
    for n_words in (40, 70, 100, 150):
        for percent in (3, 5, 10, 15, 20, 23, 35):
            line = random_text(rng, n_words)
            lines += [line, apply_random_edits(rng, line, n_words * percent // 100)]
        line = random_text(rng, n_words)
        lines += [
            line,
            " ".join(word for i, word in enumerate(line.split(" ")) if i % 8),
        ]
    pairs = list(combinations(lines, 2))
    distances = duckdb.execute(
        "SELECT levenshtein(unnest(?), unnest(?))", list(map(list, zip(*pairs)))
    ).fetchall()
    components = connected_components(
        lines,
        [pair for pair, (d,) in zip(pairs, distances) if 5 * d <= max(map(len, pair))],
    )
    expected = [
        "" if components[line] & set(lines[:i]) else line
        for i, line in enumerate(lines)
    ]

    actual = (
        dedup_lines(make_documents(spark, list(enumerate(lines))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected
    assert 24 <= expected.count("") <= 28


def test_large_cluster_and_non_duplicates_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(19)
    original_measured = line_dedup._measured
    pair_counts = []

    def measured_spy(pairs, *args):
        pair_counts.append(pairs.n_rows)
        return original_measured(pairs, *args)

    monkeypatch.setattr(line_dedup, "_measured", measured_spy)
    # Synthetic near-duplicates, plus non-duplicates that share only half of their words.
    words = random_text(rng, 60).split(" ")
    cluster = [
        apply_random_edits(rng, " ".join(words[: rng.randint(52, 60)]), 1)
        for _ in range(400)
    ]
    non_duplicates = [" ".join([*words[:30], random_text(rng, 28)]) for _ in range(10)]
    actual = (
        dedup_lines(make_documents(spark, list(enumerate([*cluster, *non_duplicates]))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [cluster[0], *[""] * 399, *non_duplicates]
    assert sum(pair_counts) < 3 * len(cluster)


def test_batching_buckets_and_pairs_preserves_all_matches(spark, monkeypatch):
    rng = random.Random(20)
    # Synthetic lines that share a prefix. Each matches only its own variant.
    prefix = random_text(rng, 8)
    originals = [f"{prefix} {random_text(rng, 30)}" for _ in range(30)]
    variants = [apply_random_edits(rng, line, 2) for line in originals]
    monkeypatch.setattr(line_dedup, "LINES_PER_WAVE", 40)
    actual = (
        dedup_lines(make_documents(spark, list(enumerate([*originals, *variants]))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*originals, *[""] * 30]


def test_shared_boilerplate_does_not_materialize_all_pairs(spark, monkeypatch):
    rng = random.Random(21)
    original_store = Workspace.store
    row_counts = []

    def store_spy(workspace, df):
        table = original_store(workspace, df)
        row_counts.append(table.n_rows)
        return table

    monkeypatch.setattr(Workspace, "store", store_spy)
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 64)
    # Synthetic lines and typos. A variant shares word n-grams with its original only in the boilerplate.
    boilerplate = random_text(rng, 20)
    prefixes = [random_text(rng, 20) for _ in range(200)]
    typos = [
        " ".join(f"x{word[1:]}" for word in text.split(" ")) for text in prefixes[:20]
    ]
    lines = [f"{text} {boilerplate}" for text in (*prefixes, *typos)]
    actual = (
        dedup_lines(
            make_documents(spark, list(enumerate(lines))), n_blocks=1, block_bits=7
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*lines[:200], *[""] * 20]
    assert max(row_counts) <= 17 * len(lines)


def test_full_simhash_table_is_scanned_only_for_bucketing(spark, monkeypatch):
    rng = random.Random(27)
    original_store = Workspace.store
    hash_files = set()
    scans = []
    # Synthetic data: many unrelated lines and one cluster of near-duplicates.
    unique_lines = [random_text(rng, 12) for _ in range(1000)]
    original = random_text(rng, 40)
    cluster = [apply_random_edits(rng, original, 1) for _ in range(20)]

    def store_spy(workspace, df):
        if hash_files.intersection(df.inputFiles()):
            scans.append(df)
        table = original_store(workspace, df)
        if "blocks" in df.columns and table.n_rows == len(unique_lines) + len(cluster):
            hash_files.update(table.rows.inputFiles())
        return table

    monkeypatch.setattr(Workspace, "store", store_spy)
    actual = (
        dedup_lines(make_documents(spark, list(enumerate([*unique_lines, *cluster]))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*unique_lines, cluster[0], *[""] * 19]
    assert len(scans) == 2


def test_cell_pairs_are_emitted_once_regardless_of_largest_group_in_bucket(spark):
    rng = random.Random(22)
    # Synthetic lines. Cells 0-19 match cells 20-39, and each group is the largest in one bucket.
    line = random_text(rng, 20)
    unrelated_line = random_text(rng, 20)
    rows = [
        (cell, cell // 20, [7, 8] if cell < 20 else [8, 7], line) for cell in range(40)
    ]
    rows += [(40, 0, [7], unrelated_line), (41, 1, [8], unrelated_line)]
    cells_df = spark.createDataFrame(
        rows, "cell long, label long, buckets array<long>, line string"
    ).selectExpr(
        "*",
        "1L as n_lines",
        "0 as radius",
        "length(line) as shortest",
        "length(line) as longest",
    )
    with Workspace(spark) as workspace:
        candidates = line_dedup._find_candidate_cell_pairs(
            MaterializedTable(cells_df, len(rows)), F.lit(True), 0.8, 50, workspace
        ).rows.collect()
    assert sorted((row.cell, row.host) for row in candidates) == list(
        product(range(20), range(20, 40))
    )


def test_cluster_with_single_pivot_is_assigned_to_few_cells(spark):
    lines_df = spark.range(1000).selectExpr(
        "id as line_id", "0L as label", "7L as bucket"
    )
    hashed_df = lines_df.selectExpr("line_id", "300 as length", "array(0L) as blocks")
    edges_df = spark.range(1, 1000).selectExpr(
        "id as left", "0L as right", "int(id % 60) as distance"
    )
    cell_sizes = Counter(
        row.cell
        for row in line_dedup._assign_cells(
            lines_df, hashed_df, MaterializedTable(edges_df, 999), 0.8
        ).collect()
    )
    assert cell_sizes.total() == 1000 and len(cell_sizes) == 10


def test_affix_filter_prunes_only_dissimilar_pairs(spark):
    rng = random.Random(23)
    # Synthetic lines. The first 200 pairs share only a prefix or a suffix.
    affix = random_text(rng, 30)
    pairs = [
        tuple(template.format(random_text(rng, 30)) for _ in "lr")
        for template in (f"{affix} {{}}", f"{{}} {affix}") * 100
    ]
    pairs += [
        (
            affix,
            apply_random_edits(rng, affix, rng.randint(0, 12))[rng.randint(0, 30) :],
        )
        for _ in range(300)
    ]
    pairs += [
        tuple("".join(rng.choices("aaaaaaé😀", k=rng.randint(0, 40))) for _ in "lr")
        for _ in range(500)
    ]
    limit = F.expr("int(greatest(length(one), length(other)) div 5)")
    predicates = (
        line_dedup._affix_distance_exceeds(F.col("one"), F.col("other"), limit),
        F.levenshtein("one", "other") > limit,
    )
    actual = list(
        map(
            tuple,
            spark.createDataFrame(pairs, "one string, other string")
            .select(*predicates)
            .collect(),
        )
    )
    assert (True, False) not in actual and (False, False) in actual
    assert actual[:200] == [(True, True)] * 200


def test_affix_filter_checks_opposite_end_when_first_overlaps_boilerplate(spark):
    rng = random.Random(24)
    # Synthetic lines with shared boilerplate close to one end and far from the other.
    boilerplate = random_text(rng, 60)
    lines = [
        f"{random_text(rng, 30)[:90]} {boilerplate} {random_text(rng, 50)}"
        for _ in range(200)
    ]
    pairs = [
        (left[::step], right[::step])
        for left, right in zip(lines[:100], lines[100:])
        for step in (1, -1)
    ]
    limit = F.expr("int(greatest(length(one), length(other)) div 5)")
    is_pruned = line_dedup._affix_distance_exceeds(F.col("one"), F.col("other"), limit)
    assert spark.createDataFrame(pairs, "one string, other string").filter(
        is_pruned
    ).count() == len(pairs)


def test_bag_distance_detects_frequency_differences_and_is_lower_bound(spark):
    rng = random.Random(25)
    # Synthetic lines. The first two pairs repeat the same words with different frequencies.
    pairs = [
        (a * 90 + b * 10, a * 10 + b * 90) for a, b in (("la ", "do "), ("да ", "не "))
    ]
    pairs += [
        (line, apply_random_edits(rng, line, rng.randint(0, 9)))
        for line in (random_text(rng, 60) for _ in range(100))
    ]
    pairs += [
        tuple("".join(rng.choices("aaab é😀", k=rng.randint(0, 60))) for _ in "lr")
        for _ in range(500)
    ]
    distances = line_dedup._bag_distance(F.col("one"), F.col("other")), F.levenshtein(
        "one", "other"
    )
    actual = (
        spark.createDataFrame([*pairs, ("", "")], "one string, other string")
        .select(*distances)
        .collect()
    )
    assert actual[:2] == [(160, 160)] * 2
    assert all(bound <= exact for bound, exact in actual)


def test_piecewise_distance_stays_aligned_on_repeated_phrases(spark):
    rng = random.Random(26)
    # Synthetic lines and edits. One line repeats single words, the other repeats a phrase.
    repeated_words = " ".join(
        word for word in random_text(rng, 6).split(" ") for _ in range(150)
    )
    phrase = random_text(rng, 6)
    repeated_phrases = " ".join(f"{random_text(rng, 10)} {phrase}" for _ in range(60))
    pairs = [
        (line, apply_random_edits(rng, line, 20))
        for line in (repeated_words, repeated_phrases)
        for _ in range(5)
    ]
    limit = F.expr("int(length(one) div 5)")
    bounds = (
        F.levenshtein("one", "other"),
        line_dedup._piecewise_distance(F.col("one"), F.col("other"), limit),
        limit,
    )
    actual = (
        spark.createDataFrame(pairs, "one string, other string")
        .select(*bounds)
        .collect()
    )
    assert all(exact <= bound <= max_distance for exact, bound, max_distance in actual)


def test_singletons_in_large_bucket_are_compared_only_once(spark, monkeypatch):
    rng = random.Random(28)
    original_is_within = line_dedup._is_within
    calls = []

    def is_within_spy(*args):
        calls.append(args)
        return original_is_within(*args)

    monkeypatch.setattr(line_dedup, "_is_within", is_within_spy)
    # Synthetic lines and typos. A variant collides with its original only in the boilerplate's buckets.
    boilerplate = random_text(rng, 20)
    prefixes = [random_text(rng, 20) for _ in range(60)]
    typos = [
        " ".join(f"x{word[1:]}" for word in text.split(" ")) for text in prefixes[:10]
    ]
    lines = [f"{text} {boilerplate}" for text in (*prefixes, *typos)]
    actual = (
        dedup_lines(
            make_documents(spark, list(enumerate(lines))), n_blocks=1, block_bits=7
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*lines[:60], *[""] * 10]
    assert len(calls) == 1


def test_line_links_to_candidate_cell_only_if_it_matches_a_member(spark):
    rng = random.Random(29)
    # Synthetic lines. Candidate 100 matches only the last line of cell 0; candidate 101 matches none.
    cell_lines = [random_text(rng, 30) for _ in range(20)]
    rows = [(i, 0, line) for i, line in enumerate(cell_lines)]
    rows += [
        (100, 100, apply_random_edits(rng, cell_lines[-1], 1)),
        (101, 101, random_text(rng, 30)),
    ]
    lines_df = spark.createDataFrame(
        rows, "line_id long, cell long, line string"
    ).selectExpr(
        "*", "cell + 5 as label", "length(line) as length", "array(7L) as buckets"
    )
    candidates_df = spark.range(100, 102).selectExpr(
        "1L as n_lines",
        "id as cell",
        "id + 5 as label",
        "0L as host",
        "5L as host_label",
        "false as is_link",
    )
    with Workspace(spark) as workspace:
        batches = line_dedup._find_cell_links(
            MaterializedTable(candidates_df, 2),
            lines_df,
            F.lit(True),
            0.8,
            50,
            workspace,
        )
        assert [tuple(edge) for batch_df in batches for edge in batch_df.collect()] == [
            (105, 5)
        ]


def test_lines_with_typos_in_every_word_match_without_comparing_longer_segments(
    spark, monkeypatch
):
    rng = random.Random(30)
    monkeypatch.setattr(
        line_dedup, "_distance_up_to", lambda *_: F.raise_error("compared").cast("int")
    )
    # Synthetic lines and typos. None of a line's alignment anchors appear in its variant.
    lines = [
        random_text(rng, 3000),
        " ".join(word for word in random_text(rng, 20).split(" ") for _ in range(150)),
    ]
    pairs = [
        (line, " ".join(f"x{word[1:]}" for word in line.split(" "))) for line in lines
    ]
    is_similar = are_similar(F.col("one"), F.col("other"), 0.8)
    assert (
        spark.createDataFrame(pairs, "one string, other string")
        .filter(is_similar)
        .count()
        == 2
    )


def test_wordwise_distance_is_upper_bound_on_levenshtein(spark):
    rng = random.Random(31)
    # Synthetic lines. Some have empty words, and some have words longer than a segment.
    alphabets = ["aab é😀", "aé" * 40 + " "] * 500
    pairs = [
        tuple("".join(rng.choices(chars, k=rng.randint(0, 70))) for _ in "lr")
        for chars in alphabets
    ]
    distances = line_dedup._wordwise_distance(
        F.col("one"), F.col("other")
    ), F.levenshtein("one", "other")
    actual = (
        spark.createDataFrame(pairs, "one string, other string")
        .select(*distances)
        .collect()
    )
    assert [bound is None for bound, _ in actual] == [
        left.count(" ") != right.count(" ") for left, right in pairs
    ]
    assert all(bound >= exact for bound, exact in actual if bound is not None)


def test_fast_edit_distance_is_exact_and_defers_to_builtin_for_non_bmp_characters(
    spark,
):
    rng = random.Random(32)
    # Synthetic lines.
    alphabets = ["aab éд中", "aab é😀😁"] * 300
    pairs = [
        tuple("".join(rng.choices(chars, k=rng.randint(0, 40))) for _ in "lr")
        for chars in alphabets
    ]
    columns = (F.col("one"), F.col("other"))
    limit = F.lit(10)
    distances = (
        line_dedup._fast_edit_distance(*columns),
        line_dedup._distance_up_to(*columns, limit),
        F.levenshtein(*columns),
    )
    actual = (
        spark.createDataFrame(pairs, "one string, other string")
        .select("*", *distances)
        .collect()
    )
    for left, right, fast, capped, exact in actual:
        assert (fast, capped) == (
            None if set(left + right) & set("😀😁") else exact,
            min(exact, 11),
        )


def test_similarity_is_unchanged_when_fast_edit_distance_is_unavailable(
    spark, monkeypatch
):
    rng = random.Random(33)
    monkeypatch.setattr(line_dedup, "_QUICK_METHOD", ("no.such.Class", "distance"))
    # Synthetic lines and edits.
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, 20))[3:])
        for line in (random_text(rng, 40) for _ in range(100))
    ]
    exact = F.expr(
        "5 * levenshtein(one, other) <= greatest(length(one), length(other))"
    )
    predicates = are_similar(F.col("one"), F.col("other"), 0.8), exact
    actual = (
        spark.createDataFrame(pairs, "one string, other string")
        .select(*predicates)
        .collect()
    )
    assert set(map(tuple, actual)) == {(True, True), (False, False)}


def test_joining_few_removals_does_not_shuffle_documents(spark, conf):
    conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = dedup_lines(
        make_documents(
            spark, [(1, "first line\nfooter"), (2, "something else\nFooter.")]
        )
    )
    assert "Exchange hashpartitioning" not in physical_plan(result_df)
    assert sorted(row.text for row in result_df.collect()) == [
        "first line\nfooter",
        "something else",
    ]


def test_concurrent_steps_overlap_and_preserve_session_conf(spark):
    barrier = threading.Barrier(2, timeout=60)
    original_conf = spark.conf.getAll

    def materialize(n_rows: int) -> MaterializedTable:
        barrier.wait()
        return workspace.store(spark.range(n_rows))

    with Workspace(spark) as workspace:
        assert [
            table.n_rows
            for table in run_concurrently(
                spark, lambda: materialize(3), lambda: materialize(5)
            )
        ] == [3, 5]
    assert spark.conf.getAll == original_conf


def test_long_values_with_common_prefix_share_no_simhash_block(spark):
    lines_df = spark.range(40).selectExpr(
        "id as line_id", "concat('checksum ', md5(string(id))) as line"
    )
    blocks = [
        block
        for row in simhash_blocks(lines_df, 5, 63).collect()
        for block in enumerate(row.blocks)
    ]
    assert len(set(blocks)) == len(blocks)


def test_empty_table(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []

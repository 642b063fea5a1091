"""Test the reports against hand-computed results and the reference SQL for each analysis."""

from datetime import datetime
from decimal import Decimal
from statistics import stdev

import pytest

from chaintally import InvalidRecordError, Settings, Store, files, plans, runtime
from chaintally.operators.reporting import ANALYSES, sort_result
from chaintally.settings import DEFAULT_TOKEN, ZERO_ADDRESS
from tests import chains
from tests.chains import BASE_EPOCH_SECONDS, MIXER, A, B, C, tx_hash
from tests.compare import as_tuples, assert_same_tuples, run_expected_sql
from tests.stops import fail_at_commit


def local_time(second):
    return datetime(2024, 10, 27, 2, 30, second)


def unprefixed_hash(number):
    return tx_hash(number)[2:]


GENERAL_FEES = [0.00021, 0.005, 0.00063, 0.00021, 0.004]
TOKEN_FEES = [0.0012, 0.0012, 0.0012, 0.0005]
WORKED_EXAMPLE_RESULTS = {
    "tx_count": [(9,)],
    "top_tx_by_value": [
        (101, local_time(12), unprefixed_hash(4), MIXER, B, 20.0),
        (100, local_time(0), unprefixed_hash(1), A, B, 1.01),
        *[(100, local_time(0), unprefixed_hash(2), A, DEFAULT_TOKEN, 0.0)] * 3,
        (101, local_time(12), unprefixed_hash(3), B, None, 0.0),
        (103, local_time(36), unprefixed_hash(5), C, MIXER, 0.0),
        (103, local_time(36), unprefixed_hash(6), C, None, 0.0),
        (104, local_time(0), unprefixed_hash(7), B, DEFAULT_TOKEN, 0.0),
    ],
    "duplicate_hashes": [(unprefixed_hash(2), 3)],
    "activity_peaks": [(local_time(0), 5), (local_time(12), 2), (local_time(36), 2)],
    "top_tx_by_gas_fee": [
        (unprefixed_hash(3), 0.0, 1e-8, 500_000, 0.005),
        (unprefixed_hash(6), 0.0, 1e-8, 400_000, 0.004),
        *[(unprefixed_hash(2), 0.0, 2e-8, 60_000, 0.0012)] * 3,
        (unprefixed_hash(4), 20.0, 3e-8, 21_000, 0.00063),
        (unprefixed_hash(7), 0.0, 1e-8, 50_000, 0.0005),
        (unprefixed_hash(1), 1.01, 1e-8, 21_000, 0.00021),
        (unprefixed_hash(5), 0.0, 1e-8, 21_000, 0.00021),
    ],
    "watchlist_senders": [(MIXER, 1)],
    "watchlist_receivers": [(MIXER, 1)],
    "block_intervals": [
        (100, local_time(0), BASE_EPOCH_SECONDS, None, 0),
        (101, local_time(12), BASE_EPOCH_SECONDS + 12, BASE_EPOCH_SECONDS, 12),
        (103, local_time(36), BASE_EPOCH_SECONDS + 36, BASE_EPOCH_SECONDS + 12, 24),
        (104, local_time(0), BASE_EPOCH_SECONDS + 3600, BASE_EPOCH_SECONDS + 36, 3564),
    ],
    "slow_blocks": [
        (103, local_time(36), BASE_EPOCH_SECONDS + 36, BASE_EPOCH_SECONDS + 12),
        (104, local_time(0), BASE_EPOCH_SECONDS + 3600, BASE_EPOCH_SECONDS + 36),
    ],
    "frequent_senders": [(A, 4), (B, 2), (C, 2)],
    "frequent_receivers": [(DEFAULT_TOKEN, 4), (B, 2), (None, 2)],
    "token_count": [(4,)],
    "token_top_by_value": [
        (100, local_time(0), unprefixed_hash(2), A, ZERO_ADDRESS, Decimal("5.00")),
        (100, local_time(0), unprefixed_hash(2), A, B, Decimal("0.14")),
        (100, local_time(0), unprefixed_hash(2), A, B, Decimal("0.12")),
        (
            104,
            local_time(0),
            unprefixed_hash(7),
            ZERO_ADDRESS,
            ZERO_ADDRESS,
            Decimal("0.00"),
        ),
    ],
    "token_activity_peaks": [(local_time(0), 4)],
    "token_frequent_senders": [(A, 3)],
    "token_frequent_receivers": [(ZERO_ADDRESS, 2), (B, 2)],
    "gas_fee_comparison": [
        (
            "general_transactions",
            0.00021,
            0.005,
            pytest.approx(0.00201),
            pytest.approx(stdev(GENERAL_FEES)),
        ),
        (
            "tether_transactions",
            0.0005,
            0.0012,
            pytest.approx(0.001025),
            pytest.approx(stdev(TOKEN_FEES)),
        ),
    ],
    "token_burns": [(1,)],
}


def expected_control_total(rows):
    values = [float(row[-1]) for row in rows if row[-1] is not None]
    return len(rows), sum(values) if values else None


def expected_previews(results, names):
    return [
        (
            name,
            position,
            None if row[0] is None or len(row) == 1 else str(row[0]),
            float(row[-1]),
        )
        for name in names
        for position, row in enumerate(
            as_tuples(results[name])[: 10 if name == "block_intervals" else 20], start=1
        )
    ]


@pytest.fixture(scope="module")
def worked_report(spark, worked_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("report"))
    with fail_at_commit(1):
        plans.full_report(spark, worked_dir, out_dir)
    assert "tx_count" not in Store(spark, out_dir)
    plans.full_report(spark, worked_dir, out_dir, settings=Settings(strict=True))
    return Store(spark, out_dir)


@pytest.mark.parametrize("name", ANALYSES)
def test_report_matches_worked_example(worked_report, name):
    assert (
        as_tuples(sort_result(name, worked_report.read(name)))
        == WORKED_EXAMPLE_RESULTS[name]
    )


def test_report_includes_every_analysis_for_empty_input(spark, tmp_path):
    totals = {
        name: tuple(rest)
        for name, *rest in plans.full_report(
            spark, chains.ChainBuilder().write(tmp_path)
        ).collect()
    }
    counts = dict.fromkeys(["tx_count", "token_count", "token_burns"], (1, 0.0))
    assert totals == dict.fromkeys(ANALYSES, (0, None)) | counts | {
        "gas_fee_comparison": (2, None)
    }


def test_strict_report_commits_nothing_on_invalid_record(spark, tmp_path):
    chain = chains.worked_example()
    chain.receipt(7, at=60, gas_used=None)
    with pytest.raises(
        InvalidRecordError, match=f"block 104: invalid transaction {tx_hash(7)}"
    ):
        plans.full_report(
            spark,
            chain.write(tmp_path),
            str(tmp_path / "out"),
            settings=Settings(strict=True),
        )
    assert Store(spark, str(tmp_path / "out")).version == 0


def test_transaction_grain_counts_each_transaction_once(spark, worked_dir, tmp_path):
    chain = chains.worked_example()
    del chain.tables["event_logs"][1:3]
    names = [*ANALYSES[:7], *ANALYSES[9:11], "gas_fee_comparison"]
    single_transfer_results = {
        name: run_expected_sql(name, chain.write(tmp_path)) for name in names
    }
    preview = plans.transaction_grain_report(spark, worked_dir)
    assert_same_tuples(
        as_tuples(preview), expected_previews(single_transfer_results, names)
    )


def test_sql_views_apply_custom_settings(spark, worked_dir):
    sql = "SELECT timestamp, tx_value_eth, log_value_usdt FROM token_rows"
    settings = Settings(
        token_contract=chains.uppercase_hex(C),
        token_decimals=0,
        time_zone="Asia/Tokyo",
        value_places=3,
    )
    df = plans.sql_views(spark, worked_dir, sql=sql, settings=settings)
    assert as_tuples(df) == [(datetime(2024, 10, 27, 9, 30), 1.005, Decimal("1.00"))]


@pytest.mark.parametrize("job", [plans.general_report, plans.token_report])
def test_report_materializes_history_once_and_cleans_up(
    spark, worked_dir, tmp_path, monkeypatch, job
):
    folders = []
    original_scratch_folder = runtime.scratch_folder

    def record_scratch_folder(*args):
        folders.append(original_scratch_folder(*args))
        return folders[-1]

    monkeypatch.setattr(runtime, "scratch_folder", record_scratch_folder)
    preview = job(spark, worked_dir, str(tmp_path))
    assert [files.exists(spark, folder) for folder in folders] == [False]
    assert preview.count()

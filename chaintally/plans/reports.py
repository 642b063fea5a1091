"""Jobs that run several analyses over one set of enriched rows and write the results together.

Each report is committed atomically, so readers see one complete set of results after an interrupted job is rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.ledger import CollectedRecords, Ledger, build_views
from chaintally.operators import analyses, decode, enrich, reporting, versions
from chaintally.operators.joins import allow_skew_split
from chaintally.operators.reporting import Report
from chaintally.plans.ingest import enforce_strictness
from chaintally.runtime import materialize, scratch_scope, union_all
from chaintally.settings import DEFAULTS, BlockRange, Settings
from chaintally.sources.export import export
from chaintally.sources.raw import RawFolder
from chaintally.sources.store import PartitionWrite, Store, Table

_VIEW_SUMMARY = """
    SELECT '{view}' AS view_name, count(*) AS n_rows, count(DISTINCT block_number) AS n_blocks,
           min(block_number) AS first_block, max(block_number) AS last_block
    FROM {view}"""


def _read_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return RawFolder(spark, data_dir, settings.file_format)["watchlist"]


def _publish_report(
    store: Store, report: Report, quarantine: dict[str, DataFrame]
) -> Report:
    """Write each result and quarantine table to its own directory, and return the results read from the store."""
    store.commit(
        *(PartitionWrite(Table(name), df) for name, df in (report | quarantine).items())
    )
    return {name: store.read(name) for name in report}


def publish_full_report(
    store: Store, ledger: Ledger, watchlist: DataFrame, **tables: DataFrame
) -> DataFrame:
    """Validate `ledger`, register its views, write all 18 analyses and `tables`, and return report control totals."""
    quarantine = enforce_strictness(ledger.quarantine(), ledger.settings)
    report = reporting.build_full_report(
        ledger.register_views(), watchlist, ledger.settings
    )
    return reporting.compute_control_totals(
        _publish_report(store, report, quarantine | tables)
    )


def full_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_blocks: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all 18 analyses for the latest `window_blocks` block numbers, and return control totals."""
    records = CollectedRecords.open(spark, data_dir, settings)
    window = BlockRange.ending_at(
        versions.get_chain_head(records.block_fetches), window_blocks
    )
    ledger = Ledger.open(spark, data_dir, replace(settings, blocks=window), pinned=True)
    return publish_full_report(Store(spark, out_dir), ledger, records.raw["watchlist"])


@contextmanager
def _materialized_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    join: Callable[..., DataFrame] = enrich.enriched,
) -> Iterator[tuple[DataFrame, dict[str, DataFrame]]]:
    """Yield the `join` of transactions and transfers, along with the quarantine tables.

    Both are materialized in a single temporary table that is available until the context exits.
    """
    ledger = Ledger.open(spark, data_dir, settings)
    transactions = allow_skew_split(ledger.checked_transactions)
    logs = allow_skew_split(ledger.checked_logs)
    dfs_by_kind = {
        "joined": join(
            decode.select_valid_transactions(transactions),
            decode.select_valid_transfers(logs),
            settings,
        ),
        "rejected_transactions": decode.rejected_transactions(transactions),
        "rejected_logs": decode.rejected_logs(logs),
    }
    with scratch_scope(spark):
        combined = materialize(
            union_all(
                df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
            )
        )
        tables = {
            kind: combined.filter(F.col("kind") == kind).selectExpr(*df.columns)
            for kind, df in dfs_by_kind.items()
        }
        yield tables.pop("joined"), enforce_strictness(tables, settings)


def _token_rows_and_other_fees(
    transactions: DataFrame, transfers: DataFrame, settings: Settings
) -> DataFrame:
    """Return the enriched rows, nulling every column except the gas fee in rows without a token transfer."""
    enriched = allow_skew_split(enrich.enriched(transactions, transfers, settings))
    non_fee_columns = [name for name in enriched.columns if name != "tx_gas_fee_eth"]
    return enriched.withColumns(
        {
            name: F.expr(f"if(log_value_usdt is null, null, {name})")
            for name in non_fee_columns
        }
    )


def general_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the eleven general analyses of the full history, register `block_times`, and return a preview of each."""
    store = Store(spark, out_dir)
    with _materialized_history(spark, data_dir, settings) as (enriched, quarantine):
        report = reporting.build_transaction_report(
            enriched, _read_watchlist(spark, data_dir, settings), settings
        )
        report |= reporting.build_block_report(
            build_views(enriched, settings)["block_times"], settings
        )
        published = _publish_report(store, report, quarantine)
    published["block_intervals"].createOrReplaceTempView("block_times")
    return reporting.build_preview(published)


def token_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write `token_rows` and the seven token analyses of the full history, and return a preview of each analysis."""
    store = Store(spark, out_dir)
    with _materialized_history(
        spark, data_dir, settings, _token_rows_and_other_fees
    ) as (enriched, quarantine):
        token_rows = enriched.filter("log_value_usdt is not null")
        report = reporting.build_token_report(enriched, token_rows, settings)
        published = _publish_report(
            store, report, quarantine | {"token_rows": token_rows}
        )
    store.read("token_rows").createOrReplaceTempView("token_rows")
    return reporting.build_preview(published)


def transaction_grain_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the transaction analyses with each transaction counted once, and return a preview of each."""
    store = Store(spark, out_dir)
    with _materialized_history(
        spark, data_dir, settings, enrich.with_largest_transfer
    ) as (transactions, quarantine):
        report = reporting.build_transaction_report(
            transactions, _read_watchlist(spark, data_dir, settings), settings
        )
        report["gas_fee_comparison"] = analyses.gas_fee_comparison(transactions)
        return reporting.build_preview(_publish_report(store, report, quarantine))


def report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all 18 analyses of the full history as Parquet, JSON and CSV; return control totals of the files.

    Each analysis is computed once and written to plain `<format>/<analysis>` directories, which a rerun overwrites.
    """
    store = Store(spark, out_dir)
    with _materialized_history(spark, data_dir, settings) as (enriched, quarantine):
        report = reporting.build_full_report(
            build_views(enriched, settings),
            _read_watchlist(spark, data_dir, settings),
            settings,
        )
        exported = export(spark, _publish_report(Store(spark), report, {}), store.root)
        _publish_report(store, {}, quarantine)
    return reporting.compute_control_totals(exported).selectExpr(
        "split_part(analysis, '/', 1) as file_format",
        "split_part(analysis, '/', 2) as analysis",
        "n_rows",
        "control_total",
    )


def sql_views(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register the five ledger views and run `sql` against them, or summarize each view if `sql` is omitted.

    The views are `transactions`, `token_transfers`, `enriched`, `token_rows` and `block_times`. They are
    decoded once, so later queries in the session do not rescan the raw tables.
    """
    ledger = Ledger.open(spark, data_dir, settings, pinned=True)
    enforce_strictness(ledger.quarantine(), settings)
    views = ledger.register_views()
    return spark.sql(
        sql or " UNION ALL ".join(_VIEW_SUMMARY.format(view=view) for view in views)
    )

"""Group analyses into reports, and summarize a report as control totals or a preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators import analyses
from chaintally.runtime import union_all
from chaintally.settings import Settings

Report = dict[str, DataFrame]

ANALYSES = (
    "tx_count",
    "top_tx_by_value",
    "duplicate_hashes",
    "activity_peaks",
    "top_tx_by_gas_fee",
    "watchlist_senders",
    "watchlist_receivers",
    "block_intervals",
    "slow_blocks",
    "frequent_senders",
    "frequent_receivers",
    "token_count",
    "token_top_by_value",
    "token_activity_peaks",
    "token_frequent_senders",
    "token_frequent_receivers",
    "gas_fee_comparison",
    "token_burns",
)

PREVIEW_ROWS = 20
SHORT_PREVIEWS = {"block_intervals": 10}

# These results are sorted by their first column; all others are ranked by their last column.
_UNRANKED_ANALYSES = ("block_intervals", "slow_blocks", "gas_fee_comparison")


def build_transaction_report(
    enriched: DataFrame, watchlist: DataFrame, settings: Settings
) -> Report:
    """Build a report of the nine transaction and address analyses."""
    return {
        "tx_count": analyses.count_rows(enriched),
        "top_tx_by_value": analyses.top_tx_by_value(enriched, settings),
        "duplicate_hashes": analyses.duplicate_hashes(enriched, settings),
        "activity_peaks": analyses.activity_peaks(enriched, settings),
        "top_tx_by_gas_fee": analyses.top_tx_by_gas_fee(enriched, settings),
        "watchlist_senders": analyses.watchlist_senders(enriched, watchlist),
        "watchlist_receivers": analyses.watchlist_receivers(enriched, watchlist),
        "frequent_senders": analyses.frequent_senders(enriched, settings),
        "frequent_receivers": analyses.frequent_receivers(enriched, settings),
    }


def build_block_report(block_times: DataFrame, settings: Settings) -> Report:
    """Build a report of the two block interval analyses."""
    return {
        "block_intervals": analyses.block_intervals(block_times),
        "slow_blocks": analyses.slow_blocks(block_times, settings),
    }


def build_token_report(
    enriched: DataFrame, token_rows: DataFrame, settings: Settings
) -> Report:
    """Build a report of the seven token analyses."""
    return {
        "token_count": analyses.count_rows(token_rows),
        "token_top_by_value": analyses.token_top_by_value(token_rows, settings),
        "token_activity_peaks": analyses.activity_peaks(token_rows, settings),
        "token_frequent_senders": analyses.token_frequent_senders(token_rows, settings),
        "token_frequent_receivers": analyses.token_frequent_receivers(
            token_rows, settings
        ),
        "gas_fee_comparison": analyses.gas_fee_comparison(enriched),
        "token_burns": analyses.token_burns(token_rows),
    }


def build_full_report(
    views: dict[str, DataFrame], watchlist: DataFrame, settings: Settings
) -> Report:
    """Build a report of all 18 analyses from a ledger's views."""
    return (
        build_transaction_report(views["enriched"], watchlist, settings)
        | build_block_report(views["block_times"], settings)
        | build_token_report(views["enriched"], views["token_rows"], settings)
    )


def compute_control_totals(report: Report) -> DataFrame:
    """Return the row count and the sum of the last column for each result, including empty results."""
    spark = next(iter(report.values())).sparkSession
    analysis_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(report))).alias("analysis")
    )
    metric_dfs = [
        result.selectExpr(
            f"'{name}' as analysis",
            "true as is_row",
            f"double(`{result.columns[-1]}`) as figure",
        )
        for name, result in report.items()
    ]
    return (
        union_all([*metric_dfs, analysis_names])
        .groupBy("analysis")
        .agg(F.count("is_row").alias("n_rows"), F.sum("figure").alias("control_total"))
    )


def build_preview(report: Report) -> DataFrame:
    """Return the top rows of each result in its sort order, keeping only the first and last columns."""
    return union_all(_preview_rows(name, result) for name, result in report.items())


def sort_result(name: str, result: DataFrame) -> DataFrame:
    """Restore the sort order of an analysis result that was read back from files."""
    return result.orderBy(*_sort_order(name, result.columns))


def _sort_order(name: str, columns: list[str]) -> list[Column]:
    return (
        [F.asc(columns[0])]
        if name in _UNRANKED_ANALYSES
        else analyses.ranking_order(columns)
    )


def _preview_rows(name: str, result: DataFrame) -> DataFrame:
    """Return a result's numbered preview rows. Applying the limit first keeps the unpartitioned window small."""
    columns = result.columns
    order = _sort_order(name, columns)
    top_rows = result.orderBy(*order).limit(SHORT_PREVIEWS.get(name, PREVIEW_ROWS))
    subject_sql = f"`{columns[0]}`" if len(columns) > 1 else "null"
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    ).selectExpr(
        f"'{name}' as analysis",
        "position",
        f"string({subject_sql}) as subject",
        f"double(`{columns[-1]}`) as figure",
    )

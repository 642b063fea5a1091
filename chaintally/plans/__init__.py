"""Job and query entry points. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

Jobs that write tables also take an `out_dir`. If it is omitted, they write to a temporary directory under
`spark.checkpoint.dir`.
"""

from chaintally.plans.audits import (
    collection_delays,
    missing_block_ranges,
    orphan_transfers,
    replaced_blocks,
)
from chaintally.plans.estimates import (
    approx_active_addresses,
    approx_frequent_addresses,
    approx_gas_fee_quantiles,
    approx_similar_senders,
)
from chaintally.plans.incremental import incremental_ingest
from chaintally.plans.ingest import (
    all_token_transfers,
    enriched_transactions,
    ingest_token_transfers,
    ingest_transactions,
    invalid_records,
    strict_range_ingest,
    token_swaps,
)
from chaintally.plans.investigations import (
    deposit_address_clusters,
    mixer_payout_candidates,
    token_pass_throughs,
    token_round_trips,
    watchlist_exposure,
    watchlist_fund_trace,
    watchlist_hops,
    watchlist_taint_shares,
)
from chaintally.plans.landing import (
    current_blocks,
    current_receipts,
    current_transfer_logs,
    latest_blocks,
)
from chaintally.plans.learning import (
    address_kind_classifier,
    address_segments,
    gas_price_forecast,
    gas_used_model,
    transaction_review_queue,
    unusual_transfer_scores,
)
from chaintally.plans.metrics import (
    activity_rollup,
    activity_spikes,
    address_profiles,
    block_gas_prices,
    counterparty_flows,
    daily_frequent_addresses,
    daily_gas_fee_comparison,
    daily_token_volumes,
    gas_overpayments,
    receiver_gas_costs,
    sender_bursts,
    sender_retention,
    token_daily_positions,
    token_holder_concentration,
    token_holding_times,
    token_supply_changes,
    transaction_summaries,
)
from chaintally.plans.network import (
    address_communities,
    address_core,
    address_rank,
    token_address_components,
)
from chaintally.plans.reports import (
    full_report,
    general_report,
    report_export,
    sql_views,
    token_report,
    transaction_grain_report,
)
from chaintally.plans.standard import (
    activity_peaks,
    block_intervals,
    duplicate_hashes,
    frequent_receivers,
    frequent_senders,
    gas_fee_comparison,
    non_token_rows,
    slow_blocks,
    token_activity_peaks,
    token_burns,
    token_count,
    token_frequent_receivers,
    token_frequent_senders,
    token_rows,
    token_top_by_value,
    top_tx_by_gas_fee,
    top_tx_by_value,
    tx_count,
    watchlist_receivers,
    watchlist_senders,
)
from chaintally.plans.streams import (
    stream_activity_windows,
    stream_latest_report,
    stream_overdue_receipts,
    stream_slow_blocks,
    stream_token_net_flows,
    stream_token_transfers,
    stream_transactions,
    stream_watchlist_alerts,
)

__all__ = [
    "activity_peaks",
    "activity_rollup",
    "activity_spikes",
    "address_communities",
    "address_core",
    "address_kind_classifier",
    "address_profiles",
    "address_rank",
    "address_segments",
    "all_token_transfers",
    "approx_active_addresses",
    "approx_frequent_addresses",
    "approx_gas_fee_quantiles",
    "approx_similar_senders",
    "block_gas_prices",
    "block_intervals",
    "collection_delays",
    "counterparty_flows",
    "current_blocks",
    "current_receipts",
    "current_transfer_logs",
    "daily_frequent_addresses",
    "daily_gas_fee_comparison",
    "daily_token_volumes",
    "deposit_address_clusters",
    "duplicate_hashes",
    "enriched_transactions",
    "frequent_receivers",
    "frequent_senders",
    "full_report",
    "gas_fee_comparison",
    "gas_overpayments",
    "gas_price_forecast",
    "gas_used_model",
    "general_report",
    "incremental_ingest",
    "ingest_token_transfers",
    "ingest_transactions",
    "invalid_records",
    "latest_blocks",
    "missing_block_ranges",
    "mixer_payout_candidates",
    "non_token_rows",
    "orphan_transfers",
    "receiver_gas_costs",
    "replaced_blocks",
    "report_export",
    "sender_bursts",
    "sender_retention",
    "slow_blocks",
    "sql_views",
    "stream_activity_windows",
    "stream_latest_report",
    "stream_overdue_receipts",
    "stream_slow_blocks",
    "stream_token_net_flows",
    "stream_token_transfers",
    "stream_transactions",
    "stream_watchlist_alerts",
    "strict_range_ingest",
    "token_activity_peaks",
    "token_address_components",
    "token_burns",
    "token_count",
    "token_daily_positions",
    "token_frequent_receivers",
    "token_frequent_senders",
    "token_holder_concentration",
    "token_holding_times",
    "token_pass_throughs",
    "token_report",
    "token_round_trips",
    "token_rows",
    "token_supply_changes",
    "token_swaps",
    "token_top_by_value",
    "top_tx_by_gas_fee",
    "top_tx_by_value",
    "transaction_grain_report",
    "transaction_review_queue",
    "transaction_summaries",
    "tx_count",
    "unusual_transfer_scores",
    "watchlist_exposure",
    "watchlist_fund_trace",
    "watchlist_hops",
    "watchlist_receivers",
    "watchlist_senders",
    "watchlist_taint_shares",
]

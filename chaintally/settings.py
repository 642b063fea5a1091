"""Configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default token contracts for stored tables and for a live node (mainnet USDT), the ERC-20 Transfer
# event topic, and the address used as the sender of mints and the receiver of burns.
DEFAULT_TOKEN = "0x5ab1e0c0ffee4d2f9b7a6c3e81d05f47a9c2b6e3"
MAINNET_TOKEN = "0xdac17f958d2ee523a2206206994597c13d831ec7"
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


@dataclass(frozen=True)
class BlockRange:
    """An inclusive range of block numbers; a bound of None leaves that side unbounded."""

    first: int | None = None
    last: int | None = None

    def __post_init__(self) -> None:
        if self.first is not None and self.last is not None and self.first > self.last:
            raise ValueError(
                f"the block range {self.first}..{self.last} ends before it starts"
            )

    @classmethod
    def ending_at(cls, head: int | None, size: int) -> BlockRange:
        """Return the range of `size` blocks ending at `head`. For an empty chain, `head` is None and treated as 0."""
        if size < 1:
            raise ValueError(f"a window holds at least one block, not {size}")
        last = 0 if head is None else head
        return cls(last - size + 1, last)

    @property
    def is_everything(self) -> bool:
        return self.first is None and self.last is None

    def widened(self, width: int) -> BlockRange:
        """Return this range expanded to the nearest bucket boundaries, with `width` blocks per bucket."""
        first = None if self.first is None else self.first // width * width
        return BlockRange(
            first, None if self.last is None else (self.last // width + 1) * width - 1
        )

    def within(self, first: int, last: int) -> BlockRange:
        """Return the intersection of this range with `[first, last]`. The two must overlap."""
        first = first if self.first is None else max(first, self.first)
        return BlockRange(first, last if self.last is None else min(last, self.last))

    def overlaps(self, first: int, last: int) -> bool:
        return (self.first is None or last >= self.first) and (
            self.last is None or first <= self.last
        )

    def condition(self, column: str = "block_number") -> Column:
        """Build a range predicate with literal bounds so it can be pushed down to file scans."""
        predicate = F.lit(True)
        if self.first is not None:
            predicate &= F.col(column) >= self.first
        if self.last is not None:
            predicate &= F.col(column) <= self.last
        return predicate

    def select(self, df: DataFrame, column: str = "block_number") -> DataFrame:
        """Filter `df` to this range. A fully unbounded range also keeps rows where `column` is null."""
        return df if self.is_everything else df.filter(self.condition(column))


@dataclass(frozen=True)
class Settings:
    """Input, decoding and reporting options.

    Attributes:
        blocks: block range to process.
        file_format: format of the raw tables, `parquet` or `json`.
        strict: fail on the first invalid record instead of quarantining it.
        token_contract: contract whose events are decoded as token transfers.
        transfer_topic: first topic of those events.
        token_decimals: token precision; an amount is its payload divided by `10 ** token_decimals`.
        native_decimals: equivalent precision for the chain's native coin.
        time_zone: time zone for all local times and dates; the session time zone is ignored.
        value_places: decimal places of coin values in the enriched table.
        gas_places: decimal places of gas prices and fees in the enriched table.
        top_k: number of entries in each ranking.
        min_count: minimum occurrences for a hash or address to count as repeated.
        max_gap_seconds: maximum gap since the previous block before a block is flagged as slow.
        part_blocks: blocks per partition in tables that are written in bulk.
        live_part_blocks: blocks per partition in incrementally updated tables. These partitions are
            smaller because an update reads every partition it affects.
        keep_versions: number of micro-batches for which a running stream retains directories that it
            wrote and then superseded. Readers must finish within this retention period.
    """

    blocks: BlockRange = BlockRange()
    file_format: str = "parquet"
    strict: bool = False
    token_contract: str = DEFAULT_TOKEN
    transfer_topic: str = TRANSFER_TOPIC
    token_decimals: int = 6
    native_decimals: int = 18
    time_zone: str = "Europe/Madrid"
    value_places: int = 2
    gas_places: int = 12
    top_k: int = 10
    min_count: int = 2
    max_gap_seconds: int = 12
    part_blocks: int = 100_000
    live_part_blocks: int = 10_000
    keep_versions: int = 50

    def __post_init__(self) -> None:
        if self.file_format not in ("parquet", "json"):
            raise ValueError(
                f"raw tables are parquet or json, not {self.file_format!r}"
            )
        if not 0 <= self.token_decimals <= 38 or not 0 <= self.native_decimals <= 38:
            raise ValueError(
                "token_decimals and native_decimals must lie between 0 and 38"
            )
        if min(self.top_k, self.part_blocks, self.live_part_blocks) < 1:
            raise ValueError("top_k, part_blocks and live_part_blocks must be positive")
        if self.keep_versions < 0:
            raise ValueError("keep_versions cannot be negative")


DEFAULTS = Settings()

"""Ledger analytics for EVM-style chains on Apache Spark.

`chaintally.plans` contains the built-in jobs. `Ledger` exposes the decoded DataFrames for custom
analyses, and `Store` reads the jobs' output tables.
"""

from chaintally.ledger import Ledger
from chaintally.operators.decode import InvalidRecordError
from chaintally.settings import BlockRange, Settings
from chaintally.sources.store import Store

__all__ = ["BlockRange", "InvalidRecordError", "Ledger", "Settings", "Store"]

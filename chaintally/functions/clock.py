"""Local date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_local_timestamp(epoch_seconds: str, time_zone: str) -> Column:
    """Convert epoch seconds to local time in `time_zone`, as a `timestamp_ntz`."""
    utc = F.expr(
        f"timestamp_ntz'1970-01-01 00:00:00' + {epoch_seconds} * interval '1' second"
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def to_local_date(epoch_seconds: str, time_zone: str) -> Column:
    """Convert epoch seconds to the local date in `time_zone`."""
    return to_local_timestamp(epoch_seconds, time_zone).cast("date")


def period_start(local_ts: str, granularity: str) -> Column:
    """Truncate a local timestamp to the start of its `hour`, `day` or `month`.

    Avoids `date_trunc`, which converts through the session time zone and shifts times in its gaps (e.g. DST).
    """
    day = "1" if granularity == "month" else f"day({local_ts})"
    hour = f"hour({local_ts})" if granularity == "hour" else "0"
    return F.expr(
        f"make_timestamp_ntz(year({local_ts}), month({local_ts}), {day}, {hour}, 0, 0)"
    )

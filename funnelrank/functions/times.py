"""Column expressions for dates and ``timestamp_ntz`` values in UTC.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a DST gap. These expressions use interval arithmetic and are independent of the time zone.
"""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelrank.config import DateRange
from funnelrank.functions.numbers import floor_div, int_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the bounds of the four-digit year range.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_literal(moment: datetime) -> Column:
    """Convert ``moment`` to a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if moment.utcoffset() is not None:
        moment = moment.replace(tzinfo=None) - moment.utcoffset()
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_in_range(
    date_range: DateRange, date_col: Column | str = "session_date"
) -> Column:
    """Check whether a date is in ``date_range``. Enables partition and row group pruning on stored columns."""
    return (F.col(date_col) if isinstance(date_col, str) else date_col).between(
        date_range.start, date_range.end
    )


def timestamp_in_range(date_range: DateRange, column: str) -> Column:
    """Check whether a timestamp is in ``date_range``. Unlike filtering on its date, this allows predicate pushdown."""
    start = datetime.combine(date_range.start, time.min)
    end = datetime.combine(date_range.end, time.max)
    return F.col(column).between(utc_literal(start), utc_literal(end))


def build_period_filters(
    column: str, cutoffs: Sequence[datetime], since: datetime | None = None
) -> list[Column]:
    """Build one filter per time period delimited by ``cutoffs``, with ``since`` as an optional lower bound."""
    ts = F.col(column)
    bounds = [
        utc_literal(cutoff)
        for cutoff in sorted(cutoffs)
        if since is None or cutoff > since
    ]
    start_filters = [
        F.lit(True) if since is None else ts >= utc_literal(since),
        *[ts >= bound for bound in bounds],
    ]
    end_filters = [*[ts < bound for bound in bounds], F.lit(True)]
    return [start & end for start, end in zip(start_filters, end_filters)]


def explode_date_range(date_range: DateRange) -> Column:
    """Generate one row per date in ``date_range``."""
    return F.explode(F.sequence(F.lit(date_range.start), F.lit(date_range.end)))


def month_start(date_col: Column | str = "session_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month").alias("month_start")


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return int_div(moment - _epoch(), F.expr("INTERVAL '0.000001' SECOND"))


def epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(moment), MICROS_PER_SECOND)


def epoch_day(moment: Column) -> Column:
    """Convert a timestamp to days since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(moment), MICROS_PER_DAY)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Returns null outside the years 1 to 9999."""
    in_range = seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    return _epoch() + F.expr("INTERVAL 1 SECOND") * F.when(in_range, seconds)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _epoch() + F.expr("INTERVAL 1 HOUR") * floor_div(
        epoch_micros(moment), MICROS_PER_HOUR
    )


def is_valid_upload_time(seconds: Column) -> Column:
    """Check that epoch seconds are valid for upload: non-null, after the Unix epoch and no later than year 9999."""
    return seconds.isNotNull() & seconds.between(1, LAST_EPOCH_SECOND)


def upload_time(seconds: Column) -> Column:
    """Format epoch seconds for upload as ``YYYY-MM-DD HH:mm:ss+00:00``, dropping fractional seconds."""
    return F.concat(
        from_epoch_seconds(F.floor(seconds)).cast("string"), F.lit("+00:00")
    )

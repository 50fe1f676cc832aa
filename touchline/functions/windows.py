"""Response-window predicates.

A request falls in a contact's window when ``D <= request_dt < D + N days``,
with ``D`` the midnight of the contact's day and ``N`` the channel's window
length. A request made earlier on the contact's own day therefore counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import CHANNEL_WINDOW_DAYS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_days(channel: Column | str, windows: Mapping[str, int] = CHANNEL_WINDOW_DAYS) -> Column:
    """Window length in days of a channel, NULL for channels that never match."""
    ch = _col(channel)
    expr = None
    for name, days in windows.items():
        cond = ch == F.lit(name)
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    if expr is None:
        return F.lit(None).cast("int")
    return expr.otherwise(F.lit(None).cast("int"))


def day_start(ts: Column | str) -> Column:
    """Midnight of the day of a zone-less timestamp, as a date."""
    return F.to_date(_col(ts))


def in_response_window(
    request_dt: Column | str,
    contact_dttm: Column | str,
    channel: Column | str,
    windows: Mapping[str, int] = CHANNEL_WINDOW_DAYS,
) -> Column:
    """``D <= request_dt < D + N``: half-open and day-aligned, never ``between``."""
    d = day_start(contact_dttm)
    n = window_days(channel, windows)
    rd = _col(request_dt)
    lo = d.cast("timestamp_ntz")
    hi = F.date_add(d, n).cast("timestamp_ntz")
    return n.isNotNull() & (rd >= lo) & (rd < hi)


def in_open_interval(t: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``lo < t < hi`` where a NULL ``hi`` means unbounded above."""
    tc, loc, hic = _col(t), _col(lo), _col(hi)
    return (loc < tc) & ((tc < hic) | hic.isNull())

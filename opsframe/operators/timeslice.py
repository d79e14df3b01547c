"""Time slices given the way operators type them.

Bounds may be a relative age (``30s``, ``5m``, ``2h``, ``7d``, measured back
from ``now``), epoch seconds, ``YYMMDD``, an ISO stamp, or ``yesterday`` /
``today``. ``now`` is always an argument: operators never read the clock, so a
re-run gives the same slice. Bounds become literal timestamps in the filter,
which Spark pushes down to the Parquet scan.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def parse_instant(spec: str | datetime, now: datetime | None = None) -> datetime:
    """Resolve one bound to an aware UTC datetime."""
    if isinstance(spec, datetime):
        return spec if spec.tzinfo else spec.replace(tzinfo=timezone.utc)
    text = spec.strip()
    if now is not None and (m := re.fullmatch(r"(\d+)([smhd])", text)):
        return now - timedelta(seconds=int(m.group(1)) * _UNITS[m.group(2)])
    if now is not None and text.lower() in ("today", "yesterday"):
        midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
        return midnight - timedelta(days=1 if text.lower() == "yesterday" else 0)
    if re.fullmatch(r"\d{6}", text):
        return datetime.strptime(text, "%y%m%d").replace(tzinfo=timezone.utc)
    if re.fullmatch(r"\d{9,}", text):
        return datetime.fromtimestamp(int(text), tz=timezone.utc)
    stamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return stamp if stamp.tzinfo else stamp.replace(tzinfo=timezone.utc)


def time_slice(df: DataFrame, ts_col: str, since=None, until=None,
               now: str | datetime | None = None) -> DataFrame:
    """Rows with ``since <= ts < until`` (either bound may be omitted)."""
    ref = parse_instant(now) if now is not None else None
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(ts_col) >= F.lit(parse_instant(since, ref)))
    if until is not None:
        cond = cond & (F.col(ts_col) < F.lit(parse_instant(until, ref)))
    return df.where(cond)

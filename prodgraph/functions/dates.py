"""Snapshot date arithmetic.

Warehouse snapshots are named by ``yyyy-MM-dd`` text; database table versions use
``yyyyMMdd`` suffixes.  These helpers are plain Python because they compute one
scalar per run (the ready date, the expiry cutoff), not a value per row.
"""

from __future__ import annotations

import datetime as _dt


def _parse(day: str | _dt.date) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    text = day.strip()
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)


def date_text(day: str | _dt.date, compact: bool = False) -> str:
    """``yyyy-MM-dd`` (or ``yyyyMMdd`` when ``compact``) for a date given in either form."""
    d = _parse(day)
    return d.strftime("%Y%m%d") if compact else d.isoformat()


def ready_date(run_date: str | _dt.date, lag_days: int) -> str:
    """The snapshot date a run loads: the run date minus the data lag."""
    return (_parse(run_date) - _dt.timedelta(days=lag_days)).isoformat()


def expiry_cutoff(as_of: str | _dt.date, keep_days: int) -> str:
    """Snapshots at or before this date are expired by a run as of ``as_of``."""
    return (_parse(as_of) - _dt.timedelta(days=keep_days)).isoformat()

"""Default run parameters of the jobs.

A run names the snapshot it works on.  These defaults describe one run over the
sample warehouse: the graph and daily dictionaries for the full snapshot of
2026-12-20, the weekly similar-word feed and relation version of 2026-12-14.
Every job takes them as keyword arguments, so a scheduler passes its own.
"""

from __future__ import annotations

import datetime as _dt

# The full current snapshot of the graph sources and the daily word feed.
DT = "2026-12-20"
# The older, partly changed snapshots.
PREVIOUS_DT = "2026-12-13"
OLDEST_DT = "2026-12-06"
# Weekly feeds: the similar-word date and the relation version.
WEEK = "2026-12-14"
VERSION = "2026-12-14"
# Day a freshness report is made for.
AS_OF = "2026-12-22"
# Feed files modified after this instant are new to an incremental run.
WATERMARK = _dt.datetime(2026, 12, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Load time used for defaulted Date and DateTime target columns.
LOAD_TIME = _dt.datetime(2026, 12, 21, 6, 30, 15, tzinfo=_dt.timezone.utc)

"""Run parameters of the refresh jobs.

``RunConfig`` gathers the settings one refresh uses: the configured
extraction start, the as-of time of the snapshot the summaries describe,
and the date range of the temperature series.  The defaults describe the
published snapshot (requests created from 2025-10-01 up to the as-of time
2026-08-01 00:00 UTC); pass another ``RunConfig`` to report at another time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunConfig:
    """Settings of one refresh run; see the module description."""

    # Configured start of extraction; a change of it restarts the cursor.
    start_date: str = "2025-10-01T00:00:00"
    # Instant the snapshot describes: open ages are measured to it, and
    # extraction reads up to it.
    as_of: str = "2026-08-01 00:00:00"
    # Inclusive range of the daily temperature series, clamped to ``today``.
    series_start: str = "2025-09-24"
    series_end: str = "2026-07-31"
    today: str = "2026-08-01"
    # Hours within which a closed request counts as resolved in time.
    target_hours: int = 72
    # Days after a closing during which a new request counts as raised again.
    raised_again_days: int = 30
    # Last month whose first report is compared with current figures.
    last_restated_month: str = "2026-06-01"
    # Rows per landed file, and the extraction look-back when extracting by
    # last-change time.
    page_size: int = 50_000
    lookback_days: int = 7
    # Day ranges landed per cursor commit.
    days_per_commit: int = 31
    # Merge only newly ingested raw rows into an existing clean table instead
    # of rebuilding it from the whole raw table (same result, less work).
    incremental_clean: bool = False
    # Request ids per range of the clean table.  An update writes whole ranges;
    # ids rise as requests are entered, so most updates touch the last few.
    range_width: int = 1_000_000

    @property
    def until(self) -> str:
        """Upper extraction bound as ISO text (``yyyy-MM-ddTHH:mm:ss``)."""
        return self.as_of.replace(" ", "T")

    def at(self, as_of: str) -> RunConfig:
        """The same settings for a run at ``as_of`` (``yyyy-MM-dd HH:mm:ss``, UTC)."""
        return replace(self, as_of=as_of, series_end=as_of[:10], today=as_of[:10])


DEFAULT_CONFIG = RunConfig()

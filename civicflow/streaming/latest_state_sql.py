"""Reference SQL (DuckDB dialect) for the streamed latest state and channel counts.

Once every raw row has streamed through, the latest state equals the batch
deduplication and the channel counts equal the batch channel trends.
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import LATEST_PER_KEY_SQL
from civicflow.operators.metrics_sql import CHANNEL_TRENDS_SQL

STREAM_LATEST_STATE_SQL = LATEST_PER_KEY_SQL
STREAM_CHANNEL_COUNTS_SQL = CHANNEL_TRENDS_SQL

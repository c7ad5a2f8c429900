"""Answers page requests from a stored table of source records, as the request API would."""

from __future__ import annotations

import duckdb


def page_fetcher(path: str):
    """``fetch(start, end, offset, limit)`` over the Parquet file at ``path``."""
    def fetch(start: str, end: str, offset: int, limit: int) -> list[dict]:
        page = duckdb.sql("""
            select * from read_parquet($path)
            where try_cast(created_date as timestamp) > $start::timestamp
              and try_cast(created_date as timestamp) <= $end::timestamp
            order by try_cast(created_date as timestamp), row_id limit $limit offset $offset""",
            params={"path": path, "start": start, "end": end, "limit": limit, "offset": offset})
        return [dict(zip(page.columns, row)) for row in page.fetchall()]
    return fetch

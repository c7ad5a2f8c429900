"""Descriptions published with every summary table, for analysts reading the catalog."""

from __future__ import annotations

TABLE_DESCRIPTIONS = {
    "agency_performance": (
        "Closed-request resolution hours per agency, complaint type and closing month, "
        "with the pair's current open backlog repeated on every month row."),
    "borough_metrics": (
        "Resolution hours and open backlog per borough and complaint type over the whole "
        "period; requests without a borough are kept as their own group."),
    "channel_trends": "Requests per intake channel and creation month.",
    "daily_volume_vs_weather": (
        "Daily heating requests (HEAT/HOT WATER) beside daily temperatures; days without "
        "requests show 0."),
    "daily_series": "Daily maximum, minimum and mean temperature in degrees Celsius.",
    "quality_log": "One row per clean-table refresh with its data-quality checks; append-only.",
    "run_log": "One row per scheduled run: what it extracted and how large the tables were afterwards; append-only.",
    "clean": "One latest-state row per service request, cleaned and typed.",
    "rejects": "Raw rows whose request id is missing or not an integer.",
}

COLUMN_DESCRIPTIONS = {
    "agency_performance": {
        "agency": "Code of the agency in charge, in capitals. Empty if unknown.",
        "complaint_type": "What the request is about, in the source's own words.",
        "month": "First day of the month that the figures on closures cover. Empty if the agency "
                 "has never closed a request of this type.",
        "closed_count": "How many requests were closed that month, with or without a usable duration.",
        "median_response_time_hours": "Half of that month's closures took at most this many hours.",
        "p90_response_hours": "Nine in ten of that month's closures took at most this many hours.",
        "open_count": "Backlog when the table was computed. It does not depend on the month, so use "
                      "one row of an agency and type, not their sum.",
        "median_open_age_hours": "Half of the backlog has waited at most this many full hours.",
    },
    "borough_metrics": {
        "borough": "Where the request applies. Empty if the source does not say.",
        "complaint_type": "What the request is about, in the source's own words.",
        "closed_count": "How many requests have been closed, with or without a usable duration.",
        "median_response_time_hours": "Half of the closures took at most this many hours.",
        "p90_response_hours": "Nine in ten closures took at most this many hours.",
        "open_count": "Backlog when the table was computed.",
        "median_open_age_hours": "Half of the backlog has waited at most this many full hours.",
    },
    "channel_trends": {
        "intake_channel": "The way in which people sent the request. Empty if unknown.",
        "month": "First day of the month in which the requests came in.",
        "complaint_count": "How many requests came in this way that month.",
    },
    "daily_volume_vs_weather": {
        "date": "Calendar day of the temperature series.",
        "temperature_2m_max": "Daily maximum temperature, degrees Celsius, two decimals.",
        "temperature_2m_min": "Daily minimum temperature, degrees Celsius, two decimals.",
        "temperature_2m_mean": "Daily mean temperature, degrees Celsius, two decimals.",
        "complaint_count": "Heating requests created that day; 0 when none.",
    },
    "daily_series": {
        "date": "Calendar day.",
        "temperature_2m_max": "Daily maximum temperature, degrees Celsius.",
        "temperature_2m_min": "Daily minimum temperature, degrees Celsius.",
        "temperature_2m_mean": "Daily mean temperature, degrees Celsius.",
    },
}

SUMMARY_TABLES = ("agency_performance", "borough_metrics", "channel_trends",
                  "daily_volume_vs_weather")

# Grain of each summary table: the columns an upsert matches on.
SUMMARY_GRAIN = {
    "agency_performance": ("agency", "complaint_type", "month"),
    "borough_metrics": ("borough", "complaint_type"),
    "channel_trends": ("intake_channel", "month"),
    "daily_volume_vs_weather": ("date",),
}

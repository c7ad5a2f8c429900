"""civicflow: Spark jobs for city service-request analytics.

Raw request versions are landed as JSON, appended to a raw table by a
checkpointed file stream, cleaned and deduplicated to one latest state per
request, checked for quality, and summarised into documented tables of
resolution times, open backlog, borough comparisons, intake-channel trends
and daily volume beside temperature.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"

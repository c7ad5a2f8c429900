"""Filtering captures by dated URL lists.

Lists change: an entry is added on one date and may be removed on another.  The
dated changes become periods of validity, and every capture is evaluated
against the entries that were active when it was fetched.

An entry is a domain, which covers its subdomains, or a domain with a path,
which covers everything below that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def validity_periods(changes: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` (null: still valid) from dated changes.

    ``changes`` has ``list``, ``entry``, ``changed_at`` and ``listed`` (false
    for a removal).  A change holds until the entry's next one; of several at
    one time a removal wins.  Rows with a null are ignored.
    """
    known = (changes.select("list", F.lower(F.regexp_replace("entry", "/+$", "")).alias("entry"), "changed_at", "listed").dropna()
                    .groupBy("list", "entry", "changed_at").agg(F.min("listed").alias("listed")))
    following = Window.partitionBy("list", "entry").orderBy("changed_at")
    return (known.withColumn("until", F.lead("changed_at").over(following)).where("listed")
                 .select("list", "entry", F.col("changed_at").alias("since"), "until"))


def covering_entries(url):
    """All entries that would cover a URL: its host, parent domains, and host with each leading path."""
    plain = F.lower(F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#@]*@)?|[?#].*$|\s", ""))
    parts = F.split(F.regexp_replace(plain, r"^([^/:]*)(:\d*)?", "$1"), "/+")
    host = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id``, ``fetched_at``, ``blocked`` and ``lists``, those that covered the URL at that time.

    A capture without a URL or time is covered by nothing.  Every capture gives
    one row, repeated rows included; other columns are ignored.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    asked = rows.dropna(subset=["url", "fetched_at"]).dropDuplicates(["url", "fetched_at"])
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = (asked.select("url", "fetched_at", F.explode(covering_entries(F.col("url"))).alias("entry"))
                  .join(validity_periods(changes), "entry").where(active)
                  .groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return rows.join(found, ["url", "fetched_at"], "left").select(
        "page_id", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))

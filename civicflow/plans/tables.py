"""Published tables: snapshot writes, upserts, append-only logs and descriptions.

Tables are external Parquet tables registered in the session catalog (a
metastore in production).  Parquet has no row-level merge, and Spark will
not overwrite a path it is reading, so every replacing write goes to a new
snapshot folder and the table is pointed at it only after the write has
succeeded: a failed write leaves the previous snapshot in place and
readable.  Large tables can be stored in ranges of their key, each with a
folder of its own, so an upsert writes only the ranges it touches.  Writes are
single-writer per table.  Old snapshot folders are
kept for recovery; removing them is left to the operator's retention
policy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


# A table in ranges is partitioned by a column of this name and the keys per range.
RANGE_OF = "_range_of_"


class DuplicateKeyError(ValueError):
    """Raised when an upsert source holds a key more than once."""


def quote_identifier(name: str) -> str:
    """A SQL identifier in backquotes, inner backquotes doubled."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """A SQL string literal with backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_run_id() -> str:
    """A unique, time-ordered id for one run's folders."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


class TableStore:
    """Tables of one schema whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "civicflow"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} "
                  f"LOCATION {quote_text(self.root + '/_schema')}")

    # ------------------------------------------------------------ naming
    def ident(self, name: str) -> str:
        """Quoted ``schema.table`` name."""
        return f"{quote_identifier(self.schema)}.{quote_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def read(self, name: str) -> DataFrame:
        """The table's current snapshot."""
        rows = self.spark.read.table(self.ident(name))
        return rows.drop(*[c for c in rows.columns if c.startswith(RANGE_OF)])

    def read_fixed(self, name: str) -> DataFrame:
        """The table as it is now, also after later writes."""
        rows = self.read(name)
        folders = list(self._ranges(name).values()) or [self.location(name)]
        return self.spark.read.schema(rows.schema).parquet(*folders)

    def location(self, name: str) -> str:
        """Folder of the table's current snapshot."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(name)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    # --------------------------------------------------------- recovery
    def _list(self, path: str) -> list[str]:
        """Names below ``path`` in any file system that Spark knows; none if it does not exist."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        place = hadoop.Path(path)
        files = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []

    def has_files(self, path: str) -> bool:
        """Whether a stream or job has written anything below ``path``."""
        return bool(self._list(path))

    def attach(self) -> None:
        """Register tables that the folder holds and the catalog does not know.

        Lets a new session with an empty catalog continue where an earlier one
        stopped: each table gets its newest snapshot whose write was completed.
        """
        for name in self._list(self.root):
            if name.startswith("_") or self.exists(name):
                continue
            written = self._written(name)
            ranges = self._ranges(name)
            if ranges:
                column = next(iter(ranges)).split("=")[0]
                self._register_ranges(name, self.spark.read.parquet(written[-1]), column)
                self._point_ranges(name, ranges)
            elif written:
                self._register(name, written[-1])

    def _written(self, name: str) -> list[str]:
        """Folders of the table's completed writes, oldest first."""
        folders = [f"{self.root}/{name}/{f}" for f in self._list(f"{self.root}/{name}")]
        return [f for f in folders if "_SUCCESS" in self._list(f)]

    def _ranges(self, name: str) -> dict[str, str]:
        """For a table stored in ranges: each range (``column=number``) and its newest folder."""
        return {part: f"{folder}/{part}" for folder in self._written(name)
                for part in self._list(folder) if part.startswith(RANGE_OF)}

    def _register_ranges(self, name: str, rows: DataFrame, column: str) -> None:
        fields = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in rows.schema if f.name != column)
        self.spark.sql(f"CREATE TABLE {self.ident(name)} ({fields}, {column} BIGINT) USING parquet "
                       f"PARTITIONED BY ({column}) LOCATION {quote_text(f'{self.root}/{name}')}")

    def _point_ranges(self, name: str, ranges: Mapping[str, str]) -> None:
        """Point ranges of the table at their new folders, one by one."""
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.ident(name)}").collect()}
        new = " ".join(f"PARTITION ({part}) LOCATION {quote_text(folder)}" for part, folder in ranges.items() if part not in known)
        if new:
            self.spark.sql(f"ALTER TABLE {self.ident(name)} ADD {new}")
        for part in known & set(ranges):
            self.spark.sql(f"ALTER TABLE {self.ident(name)} PARTITION ({part}) SET LOCATION {quote_text(ranges[part])}")
        self.spark.catalog.refreshTable(f"{self.schema}.{name}")

    def _register(self, name: str, folder: str) -> None:
        self.spark.sql(f"CREATE TABLE {self.ident(name)} USING parquet LOCATION {quote_text(folder)}")

    # ------------------------------------------------------------ writes
    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new snapshot, then point the table at it."""
        folder = f"{self.root}/{name}/snapshot={new_run_id()}"
        df.write.mode("errorifexists").parquet(folder)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.ident(name)} SET LOCATION {quote_text(folder)}")
            self.spark.catalog.refreshTable(f"{self.schema}.{name}")
        else:
            self._register(name, folder)
        return folder

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table, creating it on first use."""
        folder = f"{self.root}/{name}/log"
        df.write.mode("append").parquet(folder)
        if self.exists(name):
            self.spark.catalog.refreshTable(f"{self.schema}.{name}")
        else:
            self._register(name, folder)

    def upsert(self, name: str, source: DataFrame, keys: Sequence[str], null_safe: bool = False,
               check_unique: bool = True, range_width: int | None = None, gone: DataFrame | None = None) -> None:
        """Replace matching rows, insert new keys, keep target-only rows but for the keys in ``gone``.

        Matching uses ``=`` on the keys, or ``<=>`` with ``null_safe`` so null
        keys match each other.  A source holding a key twice is refused.
        Creates the table from the source when it does not exist; with
        ``range_width``, in ranges of so many consecutive values of its single
        whole-number key.  Later upserts of such a table write only the ranges
        in which a row changes.
        """
        if check_unique:
            # Stored first, so the check and the merge don't each compute it again.
            staged = f"{self.root}/_staging/{new_run_id()}/{name}"
            source.write.parquet(staged)
            source = self.spark.read.schema(source.schema).parquet(staged)
            repeated = (source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count())
            if repeated:
                raise DuplicateKeyError(f"upsert source for {name} repeats a key of {list(keys)}")
        created = not self.exists(name)
        if created and range_width is None:
            self.replace(name, source)
            return
        if created:
            self._register_ranges(name, source, f"{RANGE_OF}{range_width}")
        target = self.spark.read.table(self.ident(name))
        column = target.columns[-1]
        if column.startswith(RANGE_OF):
            self._upsert_ranges(name, source, target, keys[0], column, gone, created)
            return
        written = source.select(*keys) if gone is None else source.select(*keys).union(gone.select(*keys))
        kept = target.join(written, _key_match(target, written, keys, null_safe), "left_anti")
        self.replace(name, kept.unionByName(source.select(*target.columns)))

    def _upsert_ranges(self, name: str, source: DataFrame, target: DataFrame, key: str, column: str,
                       gone: DataFrame | None, created: bool) -> None:
        """Write the touched ranges anew.  If stopped midway, a rerun completes it."""
        number = F.coalesce(F.expr(f"{quote_identifier(key)} div {column.removeprefix(RANGE_OF)}"), F.lit(0))
        placed = source.withColumn(column, number).select(*target.columns)
        written = source.select(key) if gone is None else source.select(key).union(gone.select(key))
        touched = [r[0] for r in written.select(number).distinct().collect()]
        if touched and not created:
            stored, new = target.where(F.col(column).isin(touched)).alias("stored"), placed.alias("new")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in map(quote_identifier, target.columns)]
            same.append(F.col(f"new.{quote_identifier(key)}").isNotNull())
            changes = new.join(stored, same, "left_anti").select(column)
            if gone is not None:
                changes = changes.union(gone.select(number))
            touched = [r[0] for r in changes.distinct().collect()]
        if not touched:
            return
        placed = placed.where(F.col(column).isin(touched))
        kept = target.where(F.col(column).isin(touched)).join(written, key, "left_anti").select(*target.columns)
        folder = f"{self.root}/{name}/snapshot={new_run_id()}"
        # One task a range: it holds at most as many rows as the range has keys.
        kept.unionByName(placed).repartition(column).write.partitionBy(column).parquet(folder)
        filled = self._list(folder)
        for n in touched:
            if f"{column}={n}" not in filled:  # all its rows are gone
                self.spark.createDataFrame([], target.drop(column).schema).write.parquet(f"{folder}/{column}={n}")
        self._point_ranges(name, {f"{column}={n}": f"{folder}/{column}={n}" for n in touched})

    # ------------------------------------------------------ descriptions
    def describe(self, name: str, table_comment: str, column_comments: Mapping[str, str]) -> None:
        """(Re)apply the table description and one description per column."""
        ident = self.ident(name)
        self.spark.sql(f"COMMENT ON TABLE {ident} IS {quote_text(table_comment)}")
        for column, comment in column_comments.items():
            self.spark.sql(f"ALTER TABLE {ident} ALTER COLUMN {quote_identifier(column)} "
                           f"COMMENT {quote_text(comment)}")

    def descriptions(self, names: Sequence[str]) -> DataFrame:
        """Catalog read-back: one row per table and per column with its description."""
        rows = []
        for name in names:
            table = self.spark.catalog.getTable(f"{self.schema}.{name}")
            rows.append((name, None, None, bool(table.description)))
            for col in self.spark.catalog.listColumns(f"{self.schema}.{name}"):
                rows.append((name, col.name, col.dataType, bool(col.description)))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, described boolean")

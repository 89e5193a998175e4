"""Warehouse folders, versioned publishing and the load log.

Layout under one root folder (any path Spark can write, e.g. object storage)::

    bronze/batch_id=<lower bound>/   raw rows, one partition per ingest batch
    silver/batch_id=<lower bound>/   enriched rows, one partition per batch
    gold/<table>/<id>/               parts of the gold tables
    bucketed/<table>/                tables laid out for joins without a shuffle
    control/lists/<id>               which parts make up a version of the star
    control/star/v000001             the list of each published version
    control/watermarks/              the load log (Parquet, appended)
    quarantine/<kind>/               rows set aside for review

Gold tables are Parquet, which cannot be updated in place, so a load writes
new parts and then publishes all tables it changed with one small list of
parts. Readers use the newest list, so they see the four dimensions and the
fact of one load, whenever it stops. A list also carries the load mark it
reflects and the last batch of each stream. Parts that a load doesn't touch
are listed again, not copied. A batch is written straight to the folder of
its partition, so a retried batch replaces it.

Several loads may run side by side. Each publishes over the version it started
from; if another load published meanwhile, it is refused with
``StaleStarError``, no table changes, and it can run again from the newest
version. The file that names a version's list can be created only once, so of
two loads that publish at the same moment one is refused too.

Silver and the gold tables can be read by name (``<namespace>_silver`` and
``<namespace>_gold`` databases). The names are views over the current files;
opening the warehouse in a later session creates them anew.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schema import SALES_SCHEMA, SILVER_SCHEMA, WATERMARK_SCHEMA

_BATCH = T.StructField("batch_id", T.StringType())


def write_partition(df: DataFrame, path: str, column: str, value: str | int | None) -> None:
    """Replace the partition ``column=value`` of the table in ``path`` with ``df``.

    All rows share the value, so they go to its folder as they come. Dealing
    them out by the column would sort every row first.
    """
    text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    name = "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\{}[]^\x7f" else c for c in text)
    df.write.mode("overwrite").parquet(f"{path}/{column}={name}")


class StaleStarError(RuntimeError):
    """Another load published since this one started; nothing was changed, and it can run again."""


@dataclass(frozen=True)
class Part:
    """A folder of a gold table's rows; ``low`` and ``high`` bound its non-NULL keys where it was written by one.

    Without a non-NULL key, ``high`` is below ``low``.
    """

    path: str
    low: int | None = None
    high: int | None = None

    def touches(self, low: int | None, high: int | None) -> bool:
        """Whether a row with a key from ``low`` to ``high`` may be in here."""
        return self.low is None or low is None or (self.low <= high and low <= self.high)


@dataclass(frozen=True)
class Star:
    """One published state of the gold tables: their schemas and parts."""

    version: int = 0
    mark: str | None = None
    #: The last batch that each stream has brought in.
    streams: dict[str, int] = field(default_factory=dict)
    tables: dict[str, tuple[str, tuple[Part, ...]]] = field(default_factory=dict)


class FileSystem:
    """Listing and existence checks through Hadoop's FileSystem (works for object stores)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def names(self, p: str, directories: bool = True) -> list[str]:
        """Sorted names of the directories, or of the files, in a folder."""
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() == directories)

    def create(self, p: str, text: str) -> bool:
        """Write a new file; False if there is one already."""
        path, fs = self._path(p)
        try:
            out = fs.create(path, False)
        except Py4JJavaError:
            if fs.exists(path):
                return False
            raise
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        return True

    def read(self, p: str) -> str:
        path, fs = self._path(p)
        source = fs.open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()


class Warehouse:
    """One warehouse: bronze, silver, gold, the load log and quarantines."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "forecourt"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = re.sub(r"[^0-9a-zA-Z_]", "_", namespace)
        self.fs = FileSystem(spark)
        self._star = Star()
        self._namespaces_ready = False
        self._lock = threading.RLock()

    # -- paths -------------------------------------------------------------
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def log_path(self) -> str:
        return f"{self.root}/control/watermarks"

    @property
    def star_path(self) -> str:
        return f"{self.root}/control/star"

    def gold_path(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine_path(self, kind: str) -> str:
        return f"{self.root}/quarantine/{kind}"

    # -- names ---------------------------------------------------------------
    def ensure_namespaces(self) -> None:
        """Create the silver and gold databases when missing, and the names of what is stored."""
        with self._lock:
            if self._namespaces_ready:
                return
            for layer in ("silver", "gold"):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.namespace}_{layer} LOCATION '{self.root}/catalog/{layer}'"
                )
            self._namespaces_ready = True
            self._name_silver()
            for table in self.star().tables:
                self._name_gold(table)

    def _name(self, layer: str, table: str, paths: list[str], schema: T.StructType) -> None:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(layer, table)} AS {rows or f'SELECT {columns} WHERE false'}")

    def _name_silver(self) -> None:
        stored = any(d.startswith("batch_id=") for d in self.fs.names(self.silver_path))
        self._name("silver", "sales", [self.silver_path] if stored else [], T.StructType([*SILVER_SCHEMA.fields, _BATCH]))

    def _name_gold(self, table: str) -> None:
        schema, parts = self.star().tables[table]
        self._name("gold", table, [p.path for p in parts], T.StructType.fromJson(json.loads(schema)))

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.namespace}_{layer}.{table}"

    # -- gold ----------------------------------------------------------------
    def star(self) -> Star:
        """The newest published state; without tables before the first one."""
        with self._lock:
            for name in reversed(self.fs.names(self.star_path, directories=False)):
                if int(name[1:]) == self._star.version:
                    break
                found = self.fs.read(f"{self.star_path}/{name}")
                if found:  # empty if its writer stopped right there, which published nothing
                    content = json.loads(self.fs.read(f"{self.root}/control/lists/{found}"))
                    tables = {t: (schema, tuple(Part(*p) for p in parts)) for t, (schema, parts) in content["tables"].items()}
                    self._star = Star(int(name[1:]), content["mark"], content["streams"], tables)
                    break
            return self._star

    def write_part(self, table: str, df: DataFrame, key: str | None = None) -> tuple[str, tuple[Part, ...]]:
        """Write rows of a gold table, for ``publish``: their schema, and the part unless there are none.

        With ``key``, the part knows the range of that column.
        """
        path = f"{self.gold_path(table)}/{uuid.uuid4().hex}"
        seen = Observation()
        df.observe(seen, *self._bounds(key)).write.parquet(path)
        part = self._part(path, seen.get, key)
        return df.schema.json(), (part,) if part else ()

    @staticmethod
    def _bounds(key: str | None) -> list[Column]:
        known = F.col(key) if key else F.lit(None).cast("long")
        return [F.count(F.lit(1)).alias("n"), F.min(known).alias("low"), F.max(known).alias("high")]

    @staticmethod
    def _part(path: str, found: dict, key: str | None) -> Part | None:
        """The part, unless it has no rows."""
        if not found["n"]:
            return None
        return Part(path, 0, -1) if key and found["low"] is None else Part(path, found["low"], found["high"])

    def publish(
        self,
        tables: dict[str, tuple[str, tuple[Part, ...]]],
        mark: str | None = None,
        start: Star | None = None,
        streams: dict[str, int] | None = None,
    ) -> None:
        """Make the given tables current, all at once; others stay as they are.

        ``start`` is the state the tables were computed from, by default the
        newest. If it isn't the newest any more, ``StaleStarError`` is raised.
        """
        self.ensure_namespaces()
        start = start or self.star()
        # Named before the check, so that no one else's version can come between.
        version = max([0, *(int(n[1:]) for n in self.fs.names(self.star_path, directories=False))]) + 1
        if self.star().version != start.version:
            raise StaleStarError(f"version {self.star().version} was published after version {start.version}")
        content = {
            "mark": mark,
            "streams": start.streams | (streams or {}),
            "tables": {t: (schema, [(p.path, p.low, p.high) for p in parts]) for t, (schema, parts) in (start.tables | tables).items()},
        }
        name = uuid.uuid4().hex
        self.fs.create(f"{self.root}/control/lists/{name}", json.dumps(content))
        if not self.fs.create(f"{self.star_path}/v{version:06d}", name):
            raise StaleStarError(f"version {version} was published at the same time")
        for table in tables:
            self._name_gold(table)

    def publish_gold(self, table: str, df: DataFrame, mark: str | None = None) -> None:
        """Replace one gold table."""
        self.publish({table: self.write_part(table, df)}, mark)

    def adopt_gold(self, tables: dict[str, tuple[str, str | None]], mark: str | None) -> None:
        """Take existing Parquet tables, by name (path, key column), in place; they are only ever read."""
        found = {}
        for table, (path, key) in tables.items():
            schema = self.spark.read.parquet(path).schema
            part = self._part(path, self.spark.read.schema(schema).parquet(path).agg(*self._bounds(key)).first().asDict(), key)
            found[table] = schema.json(), (part,) if part else ()
        if found:
            self.publish(found, mark)

    def current_version(self, table: str) -> tuple[str | None, tuple[Part, ...]] | None:
        """The star's mark and the table's parts."""
        star = self.star()
        return (star.mark, star.tables[table][1]) if table in star.tables else None

    def read_parts(self, schema: str, parts: tuple[Part, ...]) -> DataFrame:
        kind = T.StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(kind).parquet(*[p.path for p in parts]) if parts else self.spark.createDataFrame([], kind)

    def read_gold(self, table: str, schema: T.StructType | None = None, star: Star | None = None) -> DataFrame | None:
        """A gold table as published, by default in the newest version; if it is missing, no rows of ``schema``."""
        stored = (star or self.star()).tables.get(table, (schema.json(), ()) if schema else None)
        return self.read_parts(*stored) if stored else None

    # -- buckets -------------------------------------------------------------
    def write_bucketed(self, table: str, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Store rows as a silver table in sorted buckets of ``key``; tables with equal buckets join without a shuffle."""
        self.ensure_namespaces()
        name = self.table_name("silver", table)
        # One task per bucket writes one file for it.
        dealt = df.repartition(buckets, key)
        dealt.write.bucketBy(buckets, key).sortBy(key).option("path", f"{self.root}/bucketed/{table}").saveAsTable(name)
        return self.spark.table(name)

    # -- bronze and silver ---------------------------------------------------
    def write_batch(self, layer: str, df: DataFrame, batch_id: str | None) -> None:
        """Replace one batch partition of bronze or silver."""
        write_partition(df, self.bronze_path if layer == "bronze" else self.silver_path, "batch_id", batch_id)
        if layer == "silver":
            self.ensure_namespaces()
            self._name_silver()

    def read_layer(self, layer: str) -> DataFrame:
        """All of bronze or silver; no rows before the first batch."""
        path = self.bronze_path if layer == "bronze" else self.silver_path
        schema = T.StructType([*(SALES_SCHEMA if layer == "bronze" else SILVER_SCHEMA).fields, _BATCH])
        if not self.fs.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def overwrite_silver(self, df: DataFrame) -> None:
        """Replace all of silver (a full refresh)."""
        if self.fs.exists(self.silver_path):
            none = self.spark.createDataFrame([], T.StructType([*SILVER_SCHEMA.fields, _BATCH]))
            none.write.mode("overwrite").partitionBy("batch_id").option("partitionOverwriteMode", "static").parquet(self.silver_path)
        write_partition(df, self.silver_path, "batch_id", None)
        self.ensure_namespaces()
        self._name_silver()

    # -- load log ------------------------------------------------------------
    def read_log(self) -> DataFrame:
        if not self.fs.exists(self.log_path):
            return self.spark.createDataFrame([], WATERMARK_SCHEMA)
        return self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.log_path)

    def append_log(self, rows: DataFrame) -> None:
        rows.select(*WATERMARK_SCHEMA.names).coalesce(1).write.mode("append").parquet(self.log_path)

    def write_quarantine(self, kind: str, df: DataFrame, batch_id: str | None = None) -> str:
        path = self.quarantine_path(kind)
        write_partition(df, path, "batch_id", batch_id)
        return path

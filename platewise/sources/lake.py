"""Layered tables (bronze, silver, gold, mart, ...) in a shared folder.

Publishing never overwrites files: each publication writes a new
version folder ``<root>/<layer>/<table>/v=<version>`` and then points the catalog
table ``<layer>.<table>`` at it (an external table, whose old files stay).
Readers therefore never see a half-written table, a failed write leaves the
previous version in place, and a job that loses executors can be rerun.
Removing old versions is a retention task outside these jobs, except for a lake
that is told how many to ``keep``: one that publishes the same tables again and
again removes the older versions that it wrote itself.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import lake_dir


# Catalog pointer swaps of concurrent publishers are serialized;
# the data writes themselves run in parallel.
_CATALOG_LOCK = threading.Lock()


def new_run_id() -> str:
    """A unique, time-ordered id for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Versioned Parquet tables registered as ``<layer>.<table>`` in the catalog.

    With ``keep``, only that many of a table's versions written through this
    object stay; readers of older ones must have finished.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("keep at least the newest version")
        self.spark = spark
        self.root = (root or lake_dir(spark)).rstrip("/")
        self.keep = keep
        self._written: dict[tuple[str, str], list[str]] = {}

    def location(self, layer: str, table: str) -> str:
        """A new, unused version folder for ``layer.table``."""
        return f"{self.root}/{layer}/{table}/v={new_run_id()}"

    def ensure_layer(self, layer: str) -> None:
        with _CATALOG_LOCK:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")

    def publish(self, df: DataFrame, layer: str, table: str,
                partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version of ``layer.table`` and return that version."""
        path = self.location(layer, table)
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.register(layer, table, path)
        if self.keep:
            self._retire(layer, table, path)
        return self.spark.read.parquet(path)

    def _retire(self, layer: str, table: str, path: str) -> None:
        """Note a version just written and remove those that it leaves beyond ``keep``."""
        with _CATALOG_LOCK:
            written = self._written.setdefault((layer, table), [])
            written.append(path)
            old, written[:] = written[:-self.keep], written[-self.keep:]
        for version in old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(version)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add ``df`` to ``layer.table`` as one load, which readers see whole or not at all.

        Each load is a partition with a folder of its own, which joins the table
        once it is written; earlier loads are not touched.
        """
        self.ensure_layer(layer)
        load, name = new_run_id(), f"`{layer}`.`{table}`"
        folder = f"{self.root}/{layer}/{table}"
        df.write.format("parquet").mode("errorifexists").save(f"{folder}/load={load}")
        with _CATALOG_LOCK:
            if not self.spark.catalog.tableExists(name):
                columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
                self.spark.sql(f"CREATE TABLE {name} ({columns}, load STRING) USING parquet "
                               f"PARTITIONED BY (load) LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (load = '{load}') "
                           f"LOCATION '{folder}/load={load}'")

    def register(self, layer: str, table: str, path: str) -> None:
        """Point ``layer.table`` at a written folder (an external table).

        A table that keeps its columns is repointed in place, so readers always
        find it; only one whose columns change is dropped and made anew.
        """
        self.ensure_layer(layer)
        name = f"`{layer}`.`{table}`"
        columns = self.spark.read.parquet(path).dtypes
        with _CATALOG_LOCK:
            if self.spark.catalog.tableExists(name):
                if self._is_view(name):
                    self.spark.sql(f"DROP VIEW {name}")
                elif self.spark.table(name).dtypes == columns:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                    return
                else:
                    self.spark.sql(f"DROP TABLE {name}")
            self.spark.catalog.createTable(name, path=path, source="parquet")

    def define(self, layer: str, view: str, table: str, columns: Sequence[str]) -> DataFrame:
        """Define ``layer.view`` as columns of ``layer.table``: it is listed and read like a table, but not written."""
        self.ensure_layer(layer)
        name = f"`{layer}`.`{view}`"
        with _CATALOG_LOCK:
            if self.spark.catalog.tableExists(name) and not self._is_view(name):
                self.spark.sql(f"DROP TABLE {name}")
            picked = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {picked} FROM `{layer}`.`{table}`")
        return self.spark.table(name)

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.getTable(name).tableType == "VIEW"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(f"`{layer}`.`{table}`")

    def listing(self, layer: str, names: Sequence[str] | None = None) -> DataFrame:
        """Tables of a layer (or the named ones) with row counts: layer, table_name, row_count."""
        present = sorted(r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{layer}`").collect()
                         if not r.isTemporary)
        wanted = [n for n in present if names is None or n in set(names)]
        parts = [self.table(layer, n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(layer).alias("layer"), F.lit(n).alias("table_name"), "row_count")
                 for n in wanted]
        if not parts:
            return self.spark.createDataFrame([], "layer string, table_name string, row_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

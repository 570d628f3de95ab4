"""The store: snapshot tables replaced whole and fact tables partitioned by gameweek.

Layout under the store root:

* ``draft_player_info``, ``fantasy_player_info``, ``deadlines``, ``managers`` -
  Parquet, overwritten with rows and schema on every load.
* ``player_stats``, ``player_picks`` - Parquet partitioned by ``gw``. A load
  replaces the partitions of its gameweek range with dynamic partition
  overwrite and never appends, so rerunning a load after a crash leaves the same
  store. A gameweek of the range that gets no rows is overwritten with an empty
  partition, so it reads back as no rows.
* ``load_log`` - one row per table and gameweek written, partitioned by both,
  with the row count and the moment of the landing the load saw.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftline import schemas

LOAD_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

_SCHEMAS = {**schemas.STORED, "load_log": LOAD_LOG}

_GW_FOLDER = re.compile(r"/gw=(-?[0-9]+)/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def _by_gameweek(rows: DataFrame) -> DataFrame:
    """Group rows by gameweek before a partitioned write, so each task writes few partitions.

    A rebalance lets adaptive execution size the write tasks: small gameweeks
    share a task and a large one is split across several, instead of every task
    writing a small file into every gameweek.
    """
    return rows.hint("rebalance", "gw")


class Store:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # reading -------------------------------------------------------------

    def exists(self, table: str) -> bool:
        if not path_exists(self.spark, self.path(table)):
            return False
        try:
            self.spark.read.parquet(self.path(table)).schema
        except AnalysisException:
            return False
        return True

    def read(self, table: str) -> DataFrame:
        """The stored table, or an empty frame of its schema when it was never written."""
        schema = _SCHEMAS[table]
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*[F.col(f.name) for f in schema.fields])

    def is_empty(self) -> bool:
        """True when no table of the store has been written."""
        return not any(self.exists(t) for t in schemas.STORED)

    def stored_gws(self, table: str) -> list[int]:
        """Gameweek partitions present in a fact table, read from its file listing."""
        if not self.exists(table):
            return []
        found = set()
        for path in self.spark.read.parquet(self.path(table)).inputFiles():
            match = _GW_FOLDER.search(path)
            if match:
                found.add(int(match.group(1)))
        return sorted(found)

    # writing -------------------------------------------------------------

    def write_snapshot(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a snapshot table with ``df``; returns its row count as ``(table_name, gw, rows)``.

        The count is observed while the table is written, so it costs no extra pass.
        """
        observation = Observation(f"{table}_rows")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.path(table))
        return self.spark.createDataFrame([(table, None, observation.get["rows"])], schemas.ROW_COUNTS)

    def replace_gws(self, table: str, df: DataFrame, lo: int, hi: int, gathered: bool = False) -> DataFrame:
        """Replace the ``gw`` partitions ``lo..hi`` of a fact table with the rows of ``df`` in that range.

        Partitions outside the range are untouched. Returns rows written per
        gameweek, for gameweeks that got rows.
        """
        return self.replace_gw_set(table, df, range(lo, hi + 1), gathered=gathered)

    def replace_gw_set(self, table: str, df: DataFrame, gws, schema: T.StructType | None = None, gathered: bool = False) -> DataFrame:
        """Replace the partitions of the gameweeks ``gws`` with the rows of ``df`` in them.

        Rows per gameweek are observed during the write (one conditional count
        per gameweek of the set, which the season length bounds). A gameweek of
        the set that held rows before and gets none is replaced by an empty
        partition. ``gathered`` rows are already together by gameweek and are
        written as they are.
        """
        gws = sorted(set(int(g) for g in gws))
        if not gws:
            return self.spark.createDataFrame([], schemas.ROW_COUNTS)
        schema = schema or _SCHEMAS[table]
        rows = df.where(F.col("gw").isin(gws)).select(*[F.col(f.name) for f in schema.fields])
        before = set(self.stored_gws(table))
        # Observed in the write's final stage, where each task's counts are applied once even when retried.
        observation = Observation(f"{table}_gw_rows")
        observed = (rows if gathered else _by_gameweek(rows)).observe(observation, *[F.count_if(F.col("gw") == g).alias(str(g)) for g in gws])
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("gw")
            .parquet(self.path(table))
        )
        counts = {g: observation.get[str(g)] for g in gws}
        data_fields = T.StructType([f for f in schema.fields if f.name != "gw"])
        for g in sorted(before):
            if g in counts and counts[g] == 0:
                self.spark.createDataFrame([], data_fields).write.mode("overwrite").parquet(f"{self.path(table)}/gw={g}")
        return self.spark.createDataFrame(
            [(table, g, n) for g, n in counts.items() if n > 0], schemas.ROW_COUNTS
        )

    def overwrite_facts(self, table: str, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Replace a fact table whole; returns rows written per gameweek. ``gathered`` as in ``replace_gw_set``."""
        rows = df.select(*[F.col(f.name) for f in _SCHEMAS[table].fields])
        (rows if gathered else _by_gameweek(rows)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("gw").parquet(self.path(table))
        return self.row_counts(table)

    def row_counts(self, table: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
        df = self.read(table)
        if lo is not None:
            df = df.where(F.col("gw").between(lo, hi))
        return df.groupBy("gw").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.col("gw").cast("int"), "rows"
        )

    def log_loads(self, counts: DataFrame, loaded_at: dt.datetime | None) -> None:
        """Record ``(table_name, gw, rows)`` written by one load, replacing earlier records of those keys."""
        log = counts.select(
            "table_name", "gw", "rows", F.lit(loaded_at).cast("timestamp").alias("loaded_at")
        )
        (
            log.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "gw")
            .parquet(self.path("load_log"))
        )

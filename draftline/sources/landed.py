"""Readers of the landed feeds.

Every feed document lands as rows of one table per feed (``pick_docs``,
``live_stats``, ``draft_players``, ``fantasy_players``, ``deadline_feed``,
``game_state``, ``league_teams``, ``fixtures``). A landing folder holds them as
``<root>/<name>.parquet`` (file or folder), or as JSON Lines folders
``<root>/<name>/`` written with the same schema. Each read applies the declared
schema, so a new or retyped field in a feed fails loudly instead of silently
changing a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline import schemas

FORMATS = ("parquet", "json")

#: Timestamp text in JSON landings: ISO-8601 with microseconds and offset, as the feeds fetch at microsecond precision.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Landing:
    """The landed feed tables under one root folder, optionally as of a moment.

    ``now`` hides every row fetched after it, which is how a refresh that ran
    at ``now`` saw the landing. ``league_teams`` has no fetch time and is always
    read whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        now: dt.datetime | None = None,
        fmt: str = "parquet",
    ) -> None:
        if fmt not in FORMATS:
            raise ValueError(f"unknown landing format {fmt!r}; expected one of {FORMATS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.now = now
        self.fmt = fmt

    def path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.root}/{name}{suffix}"

    def as_of(self, now: dt.datetime | None) -> "Landing":
        return Landing(self.spark, self.root, now, self.fmt)

    def table(self, name: str) -> DataFrame:
        schema = schemas.LANDED[name]
        reader = self.spark.read.schema(schema)
        if self.fmt == "json":
            df = reader.option("mode", "FAILFAST").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(self.path(name))
        else:
            df = reader.parquet(self.path(name))
        df = df.select(*[F.col(f.name) for f in schema.fields])
        if self.now is not None and "fetched_at" in df.columns:
            df = df.where(F.col("fetched_at") <= F.lit(self.now))
        return df

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The feed table as a stream of newly landed files.

        A landing folder per table is watched as a folder; a table landed as a
        single file is watched through its parent folder with a name filter.
        """
        schema = schemas.LANDED[name]
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.path(name)
        if self.fmt == "parquet" and self._is_single_file(path):
            reader = reader.option("pathGlobFilter", path.rsplit("/", 1)[1])
            path = self.root
        if self.fmt == "json":
            reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        df = reader.format(self.fmt).load(path)
        return df.select(*[F.col(f.name) for f in schema.fields])

    def _is_single_file(self, path: str) -> bool:
        files = self.spark.read.parquet(path).inputFiles()
        return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[1])

    def pick_docs(self) -> DataFrame:
        return self.table("pick_docs")

    def live_stats(self) -> DataFrame:
        """The score lines. A stat in Parquet files that the schema does not declare raises an error that names it.

        ``live_stats_as_landed`` reads those as well.
        """
        lines = self.table("live_stats")
        if self.fmt == "parquet":
            landed = self.spark.read.option("mergeSchema", True).parquet(self.path("live_stats")).schema["stats"].dataType
            new = sorted(set(landed.fieldNames()) - set(lines.schema["stats"].dataType.fieldNames()))
            if new:
                raise ValueError(f"live_stats has stats without a declared type: {', '.join(new)}")
        return lines

    def live_stats_as_landed(self) -> DataFrame:
        """The score lines with every stat that some file carries, declared or not."""
        path = self.path("live_stats")
        lines = self.spark.read.option("mergeSchema", True).parquet(path) if self.fmt == "parquet" else self.spark.read.json(path)
        return lines.select("fetch_id", "gw", "batch", "fetched_at", "id", "stats")

    def draft_players(self) -> DataFrame:
        return self.table("draft_players")

    def fantasy_players(self) -> DataFrame:
        return self.table("fantasy_players")

    def deadline_feed(self) -> DataFrame:
        return self.table("deadline_feed")

    def game_state(self) -> DataFrame:
        return self.table("game_state")

    def league_teams(self) -> DataFrame:
        return self.table("league_teams")

    def fixtures(self) -> DataFrame:
        return self.table("fixtures")

    def latest_fetch(self) -> dt.datetime | None:
        """The greatest ``fetched_at`` over every feed that the store loads; the match schedule is landed ahead."""
        parts = [
            self.table(name).agg(F.max("fetched_at").alias("m"))
            for name, schema in schemas.LANDED.items()
            if name != "fixtures" and "fetched_at" in schema.fieldNames()
        ]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union.agg(F.max("m")).first()[0]


def write_landing(tables: dict[str, DataFrame], root: str, fmt: str = "json", mode: str = "errorifexists") -> None:
    """Write feed tables as a landing folder that ``Landing(fmt=fmt)`` reads back."""
    for name, df in tables.items():
        suffix = ".parquet" if fmt == "parquet" else ""
        writer = df.write.mode(mode).format(fmt)
        if fmt == "json":
            writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        writer.save(f"{root.rstrip('/')}/{name}{suffix}")

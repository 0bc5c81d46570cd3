"""Tables with atomic replace, append and upsert, so an interrupted job never loses committed rows.

Overwriting a directory in place deletes the old rows before the new ones are durable. Instead, each write goes to a
new directory, ``generation=G/commit=C``, and becomes visible once it is complete and has a manifest listing each
partition's active commits. Replacing a table starts a new generation. Appends, upserts and compactions add
commits to it, and their cost scales with the affected partitions only. Files are never deleted:
:meth:`StoredTable.superseded` lists the paths that a retention job can remove. Assumes a single writer.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.operators.selection import latest
from kilocast.session import create_small_dataframe
from kilocast.sources.folders import Folder

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
MANIFEST_FILE = "_manifest.json"
NUM_BUCKETS = 32


class Partition(NamedTuple):
    """A partition column called ``name``, derived from a low-cardinality SQL ``expression``.

    Values must be plain words, numbers or dates that need no escaping in a directory name.

    With ``rebalance``, a shuffle coalesces each small partition into one file and splits large ones across tasks.
    Without it, every task writes a file to every partition, which is fine for a small number of partitions.
    """

    name: str
    expression: str
    rebalance: bool = True

    def value(self) -> Column:
        """Return each row's partition value as a string column."""
        return F.expr(self.expression).cast("string")


def by_month(time_col: str) -> Partition:
    """Partition by month, for tables whose updates affect recent dates."""
    return Partition("month", f"trunc(cast({time_col} AS date), 'month')")


def by_day(time_col: str) -> Partition:
    """Partition by day, for tables with a high daily volume."""
    return Partition("on_day", f"cast({time_col} AS date)")


def by_bucket(key: str, num_buckets: int = NUM_BUCKETS) -> Partition:
    """Partition by a hash of ``key``, for per-series state that has no date to partition on."""
    return Partition("bucket", f"pmod(hash({key}), {num_buckets})")


class StoredTable:
    """A versioned table at a storage location. Writers construct it directly; readers use :meth:`open`.

    Args:
        spark: The Spark session.
        location: The table's root directory.
        schema: DDL schema. Defaults to the schema of the written data. If given, a table that does not
            exist yet reads as empty.
        key: Non-null primary key columns. For a given key, later commits override earlier ones.
        partition: How to partition commits, so that merges read only the affected partitions. If the
            table has a key, it must depend on the key columns alone.
        file_format: The Spark data source format.
        options: Data source options for reads and writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        *,
        key: Sequence[str] = (),
        partition: Partition | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._declared = StructType.fromDDL(schema) if schema else None
        self._key = list(key)
        self._partition = partition
        self._format = file_format
        self._options = dict(options or {})

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "StoredTable":
        """Open an existing table using the key, partitioning and format in its manifest."""
        manifest = cls(spark, location)._required_manifest()
        settings = {name: manifest[name] for name in ("key", "file_format", "options")}
        partition = manifest["partition"] and Partition(*manifest["partition"])
        return cls(spark, location, partition=partition, **settings)

    def commits(self) -> list[str]:
        """Return the paths of all active commits, oldest first. The latest commit is included even if empty."""
        manifest = self._manifest()
        commit_ids = (
            {manifest["commit"]}.union(*manifest["parts"].values()) if manifest else ()
        )
        return [
            self._commit_folder(manifest["generation"], commit_id)
            for commit_id in sorted(commit_ids)
        ]

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self._manifest() is not None

    def schema(self) -> StructType:
        """Return the declared schema, falling back to the one in the manifest."""
        return self._declared or StructType.fromJson(
            self._required_manifest()["schema"]
        )

    def superseded(self) -> list[str]:
        """Return the paths of earlier generations and compacted partitions, which new readers no longer use."""
        manifest = self._required_manifest()
        generation_dir = f"generation={manifest['generation']}"
        stale_dirs = [
            f"generation={n}"
            for n in self._folder.numbers("generation=")
            if n < manifest["generation"]
        ]
        for commit in self._folder.numbers("commit=", generation_dir):
            for part in self._parts_in(f"{generation_dir}/commit={commit}"):
                if commit < min(manifest["parts"].get(part, [0])):
                    stale_dirs.append(f"{generation_dir}/commit={commit}/{part}")
        return [f"{self._folder.location}/{directory}" for directory in stale_dirs]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions that the rows of ``near`` map to."""
        manifest = self._manifest()
        parts = set(manifest["parts"] if manifest else ())
        if parts and near is not None and self._partition:
            partition_values = near.select(self._partition.value()).distinct().collect()
            parts &= {
                f"{self._partition.name}={value}" for (value,) in partition_values
            }
        return self._scan(manifest, parts)

    def read_matching(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read the current rows that match ``df`` on ``columns``, which must determine the partition."""
        return self.read(near=df).join(
            df.select(*columns).distinct(), list(columns), "semi"
        )

    def replace(self, df: DataFrame) -> "StoredTable":
        """Atomically overwrite the table with ``df``. Readers see the old rows until the write commits."""
        return self._write(
            df, max(self._folder.numbers("generation="), default=0) + 1, {}
        )

    def append(self, df: DataFrame) -> "StoredTable":
        """Atomically append ``df``. If the table has a key, this is an upsert."""
        manifest = self._manifest()
        return (
            self._write(df, manifest["generation"], manifest["parts"])
            if manifest
            else self.replace(df)
        )

    def insert_missing(
        self,
        df: DataFrame,
        match_columns: Sequence[str] | None = None,
        near: DataFrame | None = None,
    ) -> "StoredTable":
        """Append the distinct rows of ``df`` that match no existing row on ``match_columns`` (default: all).

        The comparison is null-safe and the operation is idempotent. For partition pruning, ``near`` can be
        a DataFrame that is cheaper to evaluate than ``df`` and maps to the same partitions.
        """
        new_rows = df.distinct()
        if self.exists():
            existing = self.read(near=df if near is None else near)
            join_condition = [
                F.expr(f"new.`{name}` <=> old.`{name}`")
                for name in match_columns or df.columns
            ]
            new_rows = new_rows.alias("new").join(
                existing.alias("old"), join_condition, "anti"
            )
        return self.append(new_rows)

    def upsert_newer(self, df: DataFrame, order_by: Sequence[str]) -> "StoredTable":
        """Upsert ``df``, keeping the row with the highest ``order_by`` per key regardless of arrival order."""
        updates = latest(df, self._key, order_by)
        if self.exists():
            old, new = (
                F.struct(*(f"{side}.{name}" for name in order_by))
                for side in ("old", "new")
            )
            is_stale = [
                *(F.col(f"new.{name}") == F.col(f"old.{name}") for name in self._key),
                old >= new,
            ]
            updates = updates.alias("new").join(
                self.read(near=df).alias("old"), is_stale, "anti"
            )
        return self.append(updates)

    def compact(self, min_commits: int = 2) -> "StoredTable":
        """Rewrite partitions that have at least ``min_commits`` commits to keep reads fast."""
        manifest = self._manifest()
        parts = manifest["parts"] if manifest else {}
        unchanged = {
            part: commits
            for part, commits in parts.items()
            if len(commits) < min_commits
        }
        if unchanged == parts:
            return self
        return self._write(
            self._scan(manifest, parts.keys() - unchanged.keys()),
            manifest["generation"],
            unchanged,
        )

    def _commit_folder(self, generation: int, commit: int) -> str:
        return f"{self._folder.location}/generation={generation}/commit={commit}"

    def _manifest(self) -> dict | None:
        for generation in reversed(self._folder.numbers("generation=")):
            for commit in reversed(
                self._folder.numbers("commit=", f"generation={generation}")
            ):
                commit_dir = f"generation={generation}/commit={commit}"
                if all(
                    self._folder.exists(f"{commit_dir}/{name}")
                    for name in ("_SUCCESS", MANIFEST_FILE)
                ):
                    return json.loads(
                        self._folder.read_text(f"{commit_dir}/{MANIFEST_FILE}")
                    )
        return None

    def _required_manifest(self) -> dict:
        if manifest := self._manifest():
            return manifest
        raise FileNotFoundError(f"No table has been written at {self._folder.location}")

    def _parts_in(self, commit_dir: str) -> list[str]:
        return (
            self._folder.names(f"{self._partition.name}=", commit_dir)
            if self._partition
            else [""]
        )

    def _scan(self, manifest: dict | None, parts: Collection[str]) -> DataFrame:
        """Merge on read: combine each partition's base commit with its delta commits, which override it by key."""
        schema = self.schema()
        if not parts:
            return create_small_dataframe(self._spark, [], schema)
        root = f"{self._folder.location}/generation={manifest['generation']}"
        part_dirs = [
            [f"{root}/commit={commit}/{part}" for commit in manifest["parts"][part]]
            for part in parts
        ]
        base_paths = [dirs[0] for dirs in part_dirs]
        delta_paths = [path for dirs in part_dirs for path in dirs[1:]]

        def load(paths: list[str]) -> DataFrame:
            return self._spark.read.load(
                paths, self._format, schema, **self._options, basePath=root
            )

        deltas = load(delta_paths) if delta_paths and self._key else None
        # Empty commits may have no data files from which to infer the "commit" partition column.
        if deltas is None or "commit" not in deltas.columns:
            return load(base_paths + delta_paths).select(*schema.names)
        updates = (
            latest(deltas, self._key, ["commit"])
            if max(map(len, part_dirs)) > 2
            else deltas
        )
        return (
            load(base_paths)
            .join(deltas, self._key, "anti")
            .select(*schema.names)
            .union(updates.select(*schema.names))
        )

    def _write(
        self, df: DataFrame, generation: int, retained: Mapping[str, list[int]]
    ) -> "StoredTable":
        """Write ``df`` as a new commit on top of each partition's ``retained`` commits."""
        commit = (
            max(self._folder.numbers("commit=", f"generation={generation}"), default=-1)
            + 1
        )
        df = df.to(self._declared) if self._declared else df
        schema = df.schema.toNullable()
        writer = df.write
        commit_dir = f"generation={generation}/commit={commit}"
        if self._partition:
            name = self._partition.name
            df = df.withColumn(name, self._partition.value())
            writer = (
                df.hint("rebalance", name) if self._partition.rebalance else df
            ).write.partitionBy(name)
        writer.save(
            self._commit_folder(generation, commit),
            self._format,
            **self._options,
            **SUCCESS_MARKER_OPTIONS,
        )
        manifest = {
            "generation": generation,
            "commit": commit,
            "parts": {
                **retained,
                **{
                    part: [*retained.get(part, ()), commit]
                    for part in self._parts_in(commit_dir)
                },
            },
            "schema": schema.jsonValue(),
            "key": self._key,
            "partition": self._partition,
            "file_format": self._format,
            "options": self._options,
        }
        self._folder.write_text(f"{commit_dir}/{MANIFEST_FILE}", json.dumps(manifest))
        return self

"""Versioned Parquet tables with atomic commits, so an interrupted job leaves no partial merge.

Each change creates a new numbered version. Its files go to a new directory, and it becomes current
once its manifest, which lists the live directories, is written. Concurrent writers are unsupported.

Streams pass their batch id as the `version` to make writes idempotent: a batch that is already
committed is skipped when it is replayed.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.session import overridden
from feedmetrics.sources.storage import StoragePath
from feedmetrics.sources.tables import create_small_dataframe
from feedmetrics.sources.workspace import cached

# A read in progress stays valid for up to RETAINED_VERSIONS - 1 further commits.
RETAINED_VERSIONS = 10

# Number of layers in one generation that are compacted into a single layer of the next.
LAYERS_PER_COMPACTION = 8

# Each task keeps one file open per partition, buffering compressed pages instead of sorting full
# rows by partition. Above the limit, it falls back to sorting the remaining rows. Large pages and
# dictionaries would use several MB per open file.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "128",
    "parquet.page.size": str(32 * 2**10),
    "parquet.enable.dictionary": "false",
}


class _Manifests:
    """Base class for tables whose numbered manifests list the data directories of each version."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._manifests = self._folder / "_versions"
        self._schema = schema
        self._own_versions: list[int] = []
        self._own_folders: set[str] = set()

    def version(self) -> int:
        """Return the current version (0-based), or -1 if nothing has been committed."""
        return max(map(int, filter(str.isdecimal, self._manifests.sizes())), default=-1)

    def _manifest(self, version: int | None = None) -> dict[str, str]:
        version = self.version() if version is None else version
        return (
            json.loads((self._manifests / str(version)).read_text())
            if version >= 0
            else {}
        )

    def _scan(self, data_dirs: Iterable[str], schema: str | None = None) -> DataFrame:
        paths = [f"{self._folder}/{data_dir}" for data_dir in data_dirs]
        if not paths:
            return create_small_dataframe(self._spark, [], schema or self._schema)
        return self._spark.read.schema(schema or self._schema).parquet(*paths)

    def _write(
        self, version: int, df: DataFrame, partition_by: str | None = None
    ) -> str:
        dir_name = f"v{version}-{uuid4().hex}"
        df.write.parquet(f"{self._folder}/{dir_name}", partitionBy=partition_by)
        self._own_folders.add(dir_name)
        return dir_name

    def _commit(self, version: int, manifest: Mapping[str, str]) -> None:
        (self._manifests / str(version)).create(json.dumps(manifest))
        self._own_versions.append(version)
        self._expire_own_versions()

    def _expire_own_versions(self) -> None:
        """Expire this instance's old versions so a long-running stream does not accumulate them.

        Versions written by earlier runs are never deleted.
        """
        if len(self._own_versions) <= RETAINED_VERSIONS:
            return
        (self._manifests / str(self._own_versions.pop(0))).discard()
        referenced_dirs = {
            data_dir.partition("/")[0]
            for version in self._own_versions
            for data_dir in self._manifest(version).values()
        }
        for dir_name in self._own_folders - referenced_dirs:
            (self._folder / dir_name).discard()
        self._own_folders &= referenced_dirs


class VersionedTable(_Manifests):
    """A copy-on-write table for changes that affect few partitions, such as the latest months.

    `section` is the partition expression: an integer derived from columns that never change for a
    row. A merge reads and rewrites only the affected partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, section: Column | None = None
    ) -> None:
        super().__init__(spark, path, schema)
        self._section = section

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version, or a retained earlier one."""
        partitions, _ = self._contents(version)
        return self._scan(partitions.values())

    def read_log(self, name: str, schema: str) -> DataFrame:
        """Read all rows that merges have appended to the named log table."""
        _, logs = self._contents()
        return self._scan(
            (logs[entry] for entry in logs if entry.startswith(f"{name}@")), schema
        )

    def initialize(self, df: DataFrame) -> None:
        """Commit `df` as version 0, unless the table already exists."""
        if self.version() < 0:
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` as a new version. `df` may derive from the current one."""
        version, (_, logs) = self.version() + 1, self._contents()
        self._commit(version, self._write_sections(version, df) | logs)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`.

        Each DataFrame in `logs` is appended to the log table of that name in the same commit.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        partitions, log_entries = self._contents(current_version)
        for name, log_df in (logs or {}).items():
            log_entries[f"{name}@{version}"] = self._write(version, log_df)

        def rewrite(keys: list[str]) -> None:
            existing_df = self._scan(
                [partitions.pop(key) for key in keys if key in partitions]
            )
            partitions.update(
                self._write_sections(version, merge_fn(existing_df, changes_df))
            )

        if self._section is None or not partitions:
            rewrite([*partitions])
        else:
            with cached(changes_df):
                rewrite(
                    [
                        str(row[0])
                        for row in changes_df.select(self._section).distinct().collect()
                    ]
                )
        self._commit(version, partitions | log_entries)

    def _contents(
        self, version: int | None = None
    ) -> tuple[dict[str, str], dict[str, str]]:
        """Split a version's manifest into partition directories and log entry directories."""
        manifest = self._manifest(version)
        logs = {entry: manifest.pop(entry) for entry in [*manifest] if "@" in entry}
        return manifest, logs

    def _write_sections(self, version: int, df: DataFrame) -> dict[str, str]:
        partition_expr = F.lit(0) if self._section is None else self._section
        with overridden(
            df.sparkSession,
            {} if self._section is None else _CONCURRENT_WRITER_SETTINGS,
        ):
            dir_name = self._write(
                version, df.withColumn("section", partition_expr), "section"
            )
        return {
            partition_dir.removeprefix("section="): f"{dir_name}/{partition_dir}"
            for partition_dir in (self._folder / dir_name).sizes()
            if partition_dir.startswith("section=")
        }


class LayeredTable(_Manifests):
    """A merge-on-read table for changes that are scattered across its keys.

    Each change is stored as a layer. Reads apply `resolve`, which must reduce the rows to one per
    key and give the same result when applied incrementally. Without it, the table is append-only.
    Layers are compacted by generation, so the layer count and write amplification grow only
    logarithmically with the number of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, path, schema)
        self._resolve = resolve

    def read(self) -> DataFrame:
        """Read the current rows, resolved to one per key."""
        layers = self._manifest()
        df = self._scan(layers.values())
        return self._resolve(df) if len(layers) > 1 else df

    def read_unresolved(self) -> DataFrame:
        """Read all layers without resolving them, avoiding a shuffle when only keys are needed."""
        return self._scan(self._manifest().values())

    def add(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit `changes_df` as a new layer, compacting any full generations into it."""
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        layers, dirs_to_compact, generation = self._manifest(current_version), [], 0
        while True:
            generation_layers = [
                name for name in layers if name.endswith(f"/{generation}")
            ]
            if len(generation_layers) + 1 < LAYERS_PER_COMPACTION:
                break
            dirs_to_compact += map(layers.pop, generation_layers)
            generation += 1
        layer_df = self._resolve(self._scan(dirs_to_compact).unionByName(changes_df))
        self._commit(
            version,
            layers | {f"{version}/{generation}": self._write(version, layer_df)},
        )

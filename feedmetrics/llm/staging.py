"""Staging tables in the cluster's shared directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from feedmetrics.session import overridden
from feedmetrics.sources.tables import write_table
from feedmetrics.sources.workspace import staging_folder

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagingTables:
    """Intermediate tables for one operator. They truncate lineage and survive executor loss."""

    def __init__(self, staging_dir: str) -> None:
        self._paths = (f"{staging_dir}/{index}" for index in count())

    def new_path(self) -> str:
        return next(self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return write_table(df, self.new_path())


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[StagingTables]:
    """Yield staging tables that are deleted on exit. Checkpoint any results needed afterwards."""
    with staging_folder(spark, purpose) as staging_dir:
        yield StagingTables(staging_dir)

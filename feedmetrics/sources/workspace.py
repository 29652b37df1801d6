"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import io
import re
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from feedmetrics.session import overridden
from feedmetrics.sources.storage import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_contexts_with_code = WeakSet()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local session, where one machine does all the work, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedmetrics-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return f"{_create_scratch_dir(spark)}/{purpose}"


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path like `new_scratch_path`, but delete it when the `with` block exits."""
    scratch_dir = _create_scratch_dir(spark)
    try:
        yield f"{scratch_dir}/{purpose}"
    finally:
        scratch_dir.discard()


def _create_scratch_dir(spark: SparkSession) -> StoragePath:
    scratch_dir = StoragePath(
        spark, f"{ensure_checkpoint_dir(spark)}/feedmetrics-{uuid4().hex}"
    )
    scratch_dir.create_scratch_folder()
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that are read repeatedly."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache `rows` within the `with` block, keeping the lineage to recompute lost partitions."""
    with overridden(rows.sparkSession, _CACHE_COALESCE_SETTINGS):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it is an archive that `--py-files` has already shipped.
    if sc in _contexts_with_code or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = StoragePath(
        spark, new_scratch_path(spark, f"feedmetrics-{uuid4().hex}.zip")
    )
    zip_path.create(zip_buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _contexts_with_code.add(sc)

"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.sources.files import is_same_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that goes when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not is_same_path(spark, configured_dir, f"{current_dir}/..")
        ):
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the scratch directory, so it is not recomputed and survives executor loss."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="fleetrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"

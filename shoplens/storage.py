"""Where jobs keep checkpoints, staged tables and result files.

Everything goes under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for reliable checkpoints.  When the setting is absent
and the session runs in local mode (tests, a laptop), a fresh local folder is
used instead; on a cluster without the setting the jobs refuse to start,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "spark.shoplens.outputDir"
#: Folders that ``staged`` made in this process, by the frame that reads them.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for result files and stored tables.

    ``spark.shoplens.outputDir`` wins; otherwise a folder beside the
    checkpoints, which is shared storage on a cluster.
    """
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/shoplens-output"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share files."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a local one, and
    pins results that must not change between evaluations (sampled range
    bounds, for instance).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new folder of shared storage and read back.

    Later steps read only the columns and rows they need, also after the loss
    of an executor.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _STAGED[table] = folder
    return table


def is_staged(df: DataFrame) -> bool:
    """Whether ``df`` is itself a result of ``staged``, still in its folder."""
    return df in _STAGED


def release(*tables: DataFrame) -> None:
    """Delete what ``staged`` wrote for these frames, which must be its own results.

    Call it once all that was derived from them is itself written: a frame still
    to be computed, or computed again after the loss of an executor, needs them.
    """
    for table in tables:
        sc = table.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

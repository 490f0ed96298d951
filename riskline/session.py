"""Where jobs keep what they write: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that folder is shared storage every executor can reach.  A job never
invents a machine-local folder there; only when the setting is absent on a local
master (unit tests, a laptop) does it create one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from riskline.settings import SALT_ENV_VAR


LOCAL_ROOT_KEY = "spark.riskline.localWorkRoot"


def work_root(spark: SparkSession) -> str:
    """Root folder for written tables, models, stream checkpoints and RDD checkpoints:
    the session's ``spark.checkpoint.dir``.  Only when that is unset and the master is
    local does the job create a folder of its own (and remember it in the session)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage reachable "
                "from every executor"
            )
        root = tempfile.mkdtemp(prefix="riskline-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


ROWS_PER_PART = 100_000
FIRST_PARTS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffles(spark: SparkSession, rows: int) -> None:
    """Let the session's shuffles start from so many parts that large tables give more
    tasks, not larger ones.  Adaptive execution puts small parts together again.  A
    setting that asks for more parts stays."""
    before = spark.conf.get(FIRST_PARTS_KEY, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if rows // ROWS_PER_PART >= int(before):
        spark.conf.set(FIRST_PARTS_KEY, rows // ROWS_PER_PART + 1)


NAMESPACE_KEY = "spark.riskline.namespace"


def job_dir(spark: SparkSession, job: str, *scope: str) -> str:
    """A stable folder for one job and input, e.g. the warehouse built from a folder.

    ``spark.riskline.namespace`` (optional) separates environments or runs that share
    one checkpoint root, so that, say, a staging run never resumes a production stream.
    The package version is part of the path: a release that changes a stream's state
    layout starts from fresh checkpoints instead of misreading old ones.
    """
    from riskline import __version__

    digest = hashlib.sha256("\x1f".join(scope).encode("utf-8")).hexdigest()[:16] if scope else "default"
    namespace = spark.conf.get(NAMESPACE_KEY, None) or "default"
    return f"{work_root(spark)}/riskline/{namespace}/v{__version__}/{job}/{digest}"


def resolve_salt(salt: str | None) -> str:
    """The pseudonymisation salt: the argument, else the environment.  No fallback."""
    value = salt if salt is not None else os.environ.get(SALT_ENV_VAR)
    if not value:
        raise ValueError(
            f"a pseudonymisation salt is required: pass salt= or set {SALT_ENV_VAR}"
        )
    return value

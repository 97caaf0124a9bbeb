"""Where jobs keep shared intermediate data.

Long jobs cut lineage and keep state in the shared folder the cluster names in
``spark.checkpoint.dir``, so the loss of an executor never loses work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a shared folder before running this job")
        d = tempfile.mkdtemp(prefix="starlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

"""Working folders for job outputs, checkpoints and stand-in stores.

Everything a job writes for itself goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage. Only a local
session without that setting gets a fresh folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_ROOT: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder this session keeps working data in."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for working data")
    key = id(sc)
    if key not in _OWN_ROOT:
        _OWN_ROOT[key] = tempfile.mkdtemp(prefix="tripflow-")
        sc.setCheckpointDir(_OWN_ROOT[key])
    return _OWN_ROOT[key]


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet created, unique to this call: ``<root>/<name>-<uuid>``."""
    return f"{work_root(spark)}/tripflow/{name}-{uuid.uuid4().hex}"

"""Spark session settings suited to the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: The JVM compiles methods up to this many bytes and only interprets longer ones.
COMPILED_METHOD = "8000"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": COMPILED_METHOD,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardstats", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, leave ``master`` unset and pass the cluster's own
    ``spark.checkpoint.dir`` and shuffle settings through ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def compiled_code(spark: SparkSession) -> Iterator[None]:
    """Run jobs on wide rows as code that the JVM compiles, whatever the session's settings.

    The parsing of a feed's many columns in one method is longer than that, and
    takes several times as long when it is interpreted.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, COMPILED_METHOD)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Read from the SparkContext (set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``). Jobs that write intermediate tables or streaming
    progress put them here, never in a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"

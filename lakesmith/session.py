"""Session helpers: building a session for the command-line jobs and finding
the shared folder for intermediate tables.

Operators never change the caller's session settings. Jobs that need to write
intermediate tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant location), never in a
machine-local temporary folder.
"""

from __future__ import annotations

import argparse
import os
import uuid

from pyspark.sql import SparkSession

from lakesmith.sources.object_store import delta_settings, s3a_settings


def build_session(app_name: str, master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session for a command-line run; settings come from the deployment plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_settings(endpoint: str | None) -> dict[str, str]:
    """Settings for an S3-compatible store, with the caller's credentials from
    ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY``; none without an endpoint."""
    if not endpoint:
        return {}
    names = ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY")
    missing = [n for n in names if not os.environ.get(n)]
    if missing:
        raise RuntimeError(f"no credentials for {endpoint}: set {' and '.join(missing)}")
    return s3a_settings(endpoint, *[os.environ[n] for n in names])


def add_store_options(parser: argparse.ArgumentParser) -> None:
    """The options of every scheduled job that say where its tables are kept and how."""
    parser.add_argument("--format", default="parquet", help="table format (parquet, or delta with its jars)")
    parser.add_argument("--endpoint", default=None, help="S3-compatible store; credentials come from the environment")


def job_settings(args: argparse.Namespace) -> dict[str, str]:
    """Session settings for a job's ``--endpoint`` and ``--format``."""
    return store_settings(args.endpoint) | (delta_settings() if args.format == "delta" else {})


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for intermediate tables"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return f"{shared_dir(spark)}/lakesmith/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/lakesmith/rdd-checkpoints")
    return sc.getCheckpointDir()

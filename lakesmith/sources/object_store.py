"""Settings that point scans and writes at an S3-compatible object store.

These return plain dictionaries of Spark settings; credentials always come from
the caller. Pass them to ``SparkSession.builder.config`` (or
``lakesmith.session.build_session``) and use ``s3a://bucket/key`` paths. The
S3A connector jars (hadoop-aws and its SDK) must be on the classpath.
"""

from __future__ import annotations


def s3a_settings(
    endpoint: str,
    access_key: str,
    secret_key: str,
    path_style_access: bool = True,
    ssl_enabled: bool = False,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible endpoint."""
    if not endpoint:
        raise ValueError("an endpoint is required")
    if not access_key or not secret_key:
        raise ValueError("credentials must come from the caller")
    settings = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style_access).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl_enabled).lower(),
    }
    settings.update(extra or {})
    return settings


def delta_settings() -> dict[str, str]:
    """Session settings that enable the Delta Lake extension and catalog
    (the Delta jars must be on the classpath)."""
    return {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }

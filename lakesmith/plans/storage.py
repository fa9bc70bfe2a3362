"""Where the jobs read and write in an S3-compatible store.

Every scan and write takes a Hadoop URI, so pointing the lake at an object
store is a matter of session settings (``lakesmith.sources.s3a_settings``) and
``s3a://bucket/...`` paths. The report here is a pre-flight view per bucket of
the listing: the URIs the jobs use and the S3A settings the session carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith import tables
from lakesmith.operators.listing import DETAIL_PREFIX, RAW_DROP_PREFIX, STATS_PREFIX
from lakesmith.sources.inventory import distinct_objects

S3A_KEYS = {
    "endpoint": "spark.hadoop.fs.s3a.endpoint",
    "path_style_access": "spark.hadoop.fs.s3a.path.style.access",
    "ssl_enabled": "spark.hadoop.fs.s3a.connection.ssl.enabled",
}


def lake_uri(bucket: str, key: str = "") -> str:
    """``s3a://bucket/key``."""
    return f"s3a://{bucket}/{key}"


def object_store_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: the raw, detail and statistics URIs, the bucket's objects
    and bytes, and the endpoint settings in force (NULL when unset)."""
    objects = distinct_objects(tables.load(spark, tables_dir, tables.LAKE_OBJECTS))
    settings = {name: spark.conf.get(key, None) for name, key in S3A_KEYS.items()}
    root = F.concat(F.lit("s3a://"), F.col("bucket"), F.lit("/"))
    per_bucket = objects.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("total_bytes")
    )
    return per_bucket.select(
        "bucket",
        root.alias("root_uri"),
        F.concat(root, F.lit(RAW_DROP_PREFIX)).alias("raw_uri"),
        F.concat(root, F.lit(DETAIL_PREFIX)).alias("detail_uri"),
        F.concat(root, F.lit(STATS_PREFIX)).alias("stats_uri"),
        "objects",
        "total_bytes",
        *[F.lit(v).cast("string").alias(k) for k, v in settings.items()],
    )

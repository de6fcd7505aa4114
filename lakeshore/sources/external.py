"""Files in object storage exposed as named relations.

The location may be any Hadoop file system URI (``s3a://bucket/key``, ``file://``).
Storage settings such as ``fs.s3a.endpoint`` or path-style access are passed as
options; they apply to this relation only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_external(spark: SparkSession, name: str, uri: str, fmt: str = "csv", schema: str | None = None,
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Register ``name`` as a view over the files at ``uri`` and return it."""
    opts = {"header": "true"} if fmt == "csv" else {}
    opts.update(options or {})
    r = spark.read.format(fmt).options(**opts)
    if schema:
        r = r.schema(schema)
    r.load(uri).createOrReplaceTempView(name)
    return spark.table(name)


def s3_options(endpoint: str, access_key: str, secret_key: str, path_style: bool = True) -> dict[str, str]:
    """Connection settings for an S3-compatible store (the s3a connector must be on
    the class path)."""
    return {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.access.key": access_key,
        "fs.s3a.secret.key": secret_key,
        "fs.s3a.path.style.access": str(path_style).lower(),
    }

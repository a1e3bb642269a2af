"""File sources and sinks: CSV with declared or inferred schemas, Parquet from
local, distributed or object stores, and append-only Parquet folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# CSV options that keep text exactly as written: surrounding spaces stay and
# NULL is told apart from the empty string.
_EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headed CSV with a declared schema.

    The header is checked against the schema (names and count), so a file
    whose columns moved fails instead of shifting values into the wrong
    columns.  Empty cells read as NULL and strings keep their spaces.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    header = (spark.read.options(**_EXACT_TEXT).option("header", "false")
              .csv(path).limit(1).collect())
    if header:
        names = [v for v in header[0]]
        if names != schema.fieldNames():
            raise ValueError(f"CSV header {names} does not match the declared schema "
                             f"{schema.fieldNames()} in {path}")
    return (spark.read.options(**_EXACT_TEXT)
            .option("header", "true").option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .schema(schema).csv(path))


def scan_csv_inferred(spark: SparkSession, path: str, header: bool = False,
                      prefix: str = "C") -> DataFrame:
    """Read CSV inferring column types; headerless columns are named
    ``<prefix>1..<prefix>n`` by position.  Inference reads the data twice, so
    it is meant for exploration and small files."""
    df = (spark.read.options(**_EXACT_TEXT).option("header", str(header).lower())
          .option("inferSchema", "true").csv(path))
    if not header:
        df = df.toDF(*[f"{prefix}{i + 1}" for i in range(len(df.columns))])
    return df


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV with every column as nullable text."""
    return spark.read.options(**_EXACT_TEXT).option("header", "false").csv(path)


# Marker written for NULL so that NULL and the empty string survive a round trip.
NULL_MARKER = "\\N"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a headed, quoted CSV that keeps surrounding spaces, writes NULL as
    ``\\N`` and the empty string as ``""``."""
    (df.write.mode(mode).option("header", "true").option("nullValue", NULL_MARKER)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("escape", '"')
     .csv(path))
    return path


def read_csv_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` with its schema."""
    return (spark.read.options(**_EXACT_TEXT).option("header", "true")
            .option("nullValue", NULL_MARKER).schema(schema).csv(path))


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   options: dict[str, str] | None = None) -> str:
    """Append ``df`` to a Parquet folder, optionally partitioned."""
    writer = df.write.mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


_CREDENTIAL_VARS = ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY", "AWS_SESSION_TOKEN")
_OBJECT_STORE_SCHEMES = ("s3a://", "s3://", "s3n://")


def object_store_options(env: dict[str, str] | None = None) -> dict[str, str]:
    """Hadoop options for temporary object-store credentials taken from the
    environment (access key, secret and session token)."""
    env = dict(os.environ if env is None else env)
    missing = [v for v in _CREDENTIAL_VARS if not env.get(v)]
    if missing:
        raise PermissionError("object-store credentials missing from the environment: "
                              + ", ".join(missing))
    return {
        "fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider",
        "fs.s3a.access.key": env["AWS_ACCESS_KEY_ID"],
        "fs.s3a.secret.key": env["AWS_SECRET_ACCESS_KEY"],
        "fs.s3a.session.token": env["AWS_SESSION_TOKEN"],
    }


def scan_parquet(spark: SparkSession, uri: str, env: dict[str, str] | None = None) -> DataFrame:
    """Read Parquet with the file's own schema.

    For an object-store address the temporary credentials come from the
    environment and are passed as per-read Hadoop options; missing
    credentials or a missing connector raise a clear error.  Other addresses
    (local, HDFS) are read directly.
    """
    reader = spark.read
    if uri.startswith(_OBJECT_STORE_SCHEMES):
        reader = reader.options(**object_store_options(env))
    try:
        return reader.parquet(uri)
    except Exception as err:  # the connector error surfaces as a JVM exception
        text = str(err)
        if "No FileSystem for scheme" in text or "S3AFileSystem" in text:
            raise RuntimeError(f"no object-store connector on the classpath to read {uri}; "
                               "add the hadoop-aws package") from err
        if isinstance(err, AnalysisException):
            raise
        raise

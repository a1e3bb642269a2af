"""Keyed (wide-column) stores scanned as whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def scan_keyed_table(spark: SparkSession, keyspace: str, table: str,
                     options: dict[str, str] | None = None,
                     source_format: str = CASSANDRA_FORMAT) -> DataFrame:
    """Scan a whole keyed table with connection options.

    With the default format the Cassandra connector must be on the
    classpath; ``source_format`` lets the same job run on another store, for
    example a Parquet export of the table (pass its ``path`` in options).
    """
    opts = dict(options or {})
    if source_format == CASSANDRA_FORMAT:
        opts.update({"keyspace": keyspace, "table": table})
    try:
        return spark.read.format(source_format).options(**opts).load()
    except Exception as err:
        if "DATA_SOURCE_NOT_FOUND" in str(err) or "Failed to find data source" in str(err):
            raise RuntimeError(f"no connector for {source_format} on the classpath") from err
        raise

"""Partitioned reads straight from the operational relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.schema import SCHEMAS


def read_jdbc(spark: SparkSession, url: str, table: str, lower_bound: int, upper_bound: int,
              num_partitions: int, properties: dict[str, str] | None = None,
              column: str = "id") -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` parallel range queries on ``column``.

    Each task reads one stride of the id range, so the read scales with the
    executors instead of one connection.  The result is cast to the declared
    schema, so a database type (such as ``SERIAL`` or ``NUMERIC``) never leaks
    into later plans.
    """
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, partitionColumn=column, lowerBound=str(lower_bound),
        upperBound=str(upper_bound), numPartitions=str(num_partitions), fetchsize="10000")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lowered[f.name]).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS[table].fields])

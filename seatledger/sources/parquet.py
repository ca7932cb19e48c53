"""Typed scans of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.schema import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored column has a different type from the declared one."""


def table_path(path: str, table: str, fmt: str = "parquet") -> str:
    return f"{path.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               allow_missing: bool = False) -> DataFrame:
    """Scan ``<path>/<table>.<fmt>`` with the declared schema.

    Types are never inferred from the data and never silently cast: the file
    schema (the footers of all Parquet files) is compared with the declaration and
    any column of another type raises :class:`SchemaMismatch`.  The result has the
    declared columns in declared order, so later projections prune the scan.
    ``allow_missing`` lets an older extract without later-added columns through;
    :func:`seatledger.sources.evolve.evolve_schema` fills those in.
    """
    declared = SCHEMAS[table]
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    else:
        reader = reader.schema(declared)
    try:
        raw = reader.load(table_path(path, table, fmt))
    except Exception as error:
        if "[CANNOT_MERGE_SCHEMAS]" not in str(error):
            raise
        raise SchemaMismatch(f"the files of {table} store a column with different types") from error
    found = {f.name: f.dataType for f in raw.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            if allow_missing:
                continue
            raise SchemaMismatch(f"{table}.{field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}.{field.name} is stored as {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return raw.select(*[F.col(f.name) for f in declared.fields if f.name in found])


READ_BOOKINGS_SQL = "SELECT id, passenger_id, flight_id, created_at FROM bookings"

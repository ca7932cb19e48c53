"""seatledger: airline ticketing analytics and batch maintenance on Spark.

Every operator takes DataFrames (usually a :class:`~seatledger.tables.Tables`
bundle) and returns DataFrames.  Nothing is collected to the driver; the work
is declared with the DataFrame API so Catalyst can prune columns, push filters
into the Parquet scan and choose join strategies.
"""

from seatledger.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]

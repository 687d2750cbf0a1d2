"""JDBC sink for the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    num_partitions: int = 8,
) -> None:
    """Writes rows to a database table; ``num_partitions`` caps the number of
    concurrent connections."""
    df.write.option("numPartitions", num_partitions).jdbc(url, table, mode=mode, properties=properties)

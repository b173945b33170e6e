"""Sinks: stored tables, published views, replaced database tables, quarantine folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def store_table(
    df: DataFrame,
    layer: str,
    name: str,
    warehouse_dir: str,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Store a full result as ``layer.name``, replacing the previous table.

    The layer's namespace is created when missing. Rows are written under
    ``<warehouse_dir>/<layer>/<name>``; with ``sort_by`` the files hold the
    rows in that global order (a range-partitioned sort, no single task).
    Returns the stored table as read back from the catalog.
    """
    spark = df.sparkSession
    root = warehouse_dir.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
    # A global sort samples its input before sorting it. Both passes read the
    # input's last shuffle, so a stored copy of all rows would only cost disk.
    out = df.orderBy(*sort_by) if sort_by else df
    (out.write.mode("overwrite")
        .option("path", f"{root}/{layer}/{name}")
        .format("parquet")
        .saveAsTable(f"{layer}.{name}"))
    return spark.table(f"{layer}.{name}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model by name without storing rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a whole result to ``path`` (replacing it) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_database_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    schema: str | None = None,
) -> None:
    """Drop and recreate a relational table from ``df`` over JDBC, column names lower-cased.

    ``schema`` is created first when the database supports
    ``CREATE SCHEMA``; the DataFrame's own columns are written, with no added
    index column.
    """
    props = dict(properties or {})
    lowered = df.toDF(*[c.lower() for c in df.columns])
    target = f"{schema}.{table}" if schema else table
    if schema:
        _ensure_database_schema(df.sparkSession, url, schema, props)
    (lowered.write.mode("overwrite")
        .option("truncate", "false")
        .jdbc(url, target, properties=props))


def _ensure_database_schema(spark, url: str, schema: str, props: dict[str, str]) -> None:
    """Create a database schema if missing, through the JVM's JDBC driver manager."""
    jvm = spark._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            info.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        meta = conn.getMetaData()
        rs = meta.getSchemas()
        existing = set()
        while rs.next():
            existing.add(rs.getString(1).upper())
        rs.close()
        if schema.upper() not in existing:
            stmt = conn.createStatement()
            stmt.executeUpdate(f"CREATE SCHEMA {schema}")
            stmt.close()
    finally:
        conn.close()


def read_database_table(
    spark,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_by: str | None = None,
    value_range: Sequence[int | None] = (None, None),
    parts: int | None = None,
) -> DataFrame:
    """Read a table over JDBC, in parallel ranges of the whole-number column ``split_by`` when its range is known.

    Rows outside ``value_range`` and NULLs are read too, by the outermost tasks.
    """
    low, high = value_range
    if split_by is None or low is None or high is None:
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    return spark.read.jdbc(url, table, column=split_by, lowerBound=low, upperBound=high + 1,
                           numPartitions=parts or spark.sparkContext.defaultParallelism, properties=dict(properties or {}))

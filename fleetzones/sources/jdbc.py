"""Relational database sources and sinks over JDBC.

The ping scan pushes the time window to the database (it appears in the
scan's pushed filters) and splits the read into range partitions on
``pos_time`` so executors read in parallel.  The sinks write to tables of their own
first and add what is new to the real ones in one transaction, so neither a
repeated task nor a rerun adds a row twice, and all tables change together.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetzones.functions import as_timestamp
from fleetzones.operators.occupancy import check_window
from fleetzones.sources.feeds import feed_pings
from fleetzones.sources.schemas import FEED_COLUMNS, ZONE_SCHEMA


def jdbc_feed(spark: SparkSession, url: str, table: str, start, end, properties: dict | None = None,
              num_partitions: int = 8, fetch_size: int = 10000) -> DataFrame:
    """One feed's rows of a closed time window, read in ``num_partitions``
    range partitions of pos_time; the window predicate runs in the database."""
    s, e = check_window(start, end)
    opts = dict(properties or {})
    opts.update({
        "url": url, "dbtable": table, "partitionColumn": "pos_time",
        "lowerBound": s.strftime("%Y-%m-%d %H:%M:%S"), "upperBound": e.strftime("%Y-%m-%d %H:%M:%S"),
        "numPartitions": str(int(num_partitions)), "fetchsize": str(int(fetch_size)),
    })
    df = spark.read.format("jdbc").options(**opts).load()
    cols = [c for c in FEED_COLUMNS if c in df.columns]
    return df.select(*cols).where(F.col("pos_time").between(as_timestamp(s), as_timestamp(e)))


def jdbc_ping_scan(spark: SparkSession, url: str, start, end, main_table: str = "taxigps",
                   second_table: str = "k_h_taxigps", properties: dict | None = None,
                   num_partitions: int = 8) -> DataFrame:
    """Both feeds' pings of a window, stacked as in ``pings_union``."""
    a = jdbc_feed(spark, url, main_table, start, end, properties, num_partitions)
    b = jdbc_feed(spark, url, second_table, start, end, properties, num_partitions)
    return feed_pings(a, main_table).unionByName(feed_pings(b, second_table))


def jdbc_zone_scan(spark: SparkSession, url: str, table: str = "taxi_region",
                   properties: dict | None = None) -> DataFrame:
    """The zone vertices of a database table, as ``read_zones`` gives them; the
    table may hold coordinates as numbers or as text."""
    stored = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {})).load()
    return stored.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA))


def _connect(spark: SparkSession, url: str, properties: dict):
    """A connection of Spark's driver to the database."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, str(value))
    if "driver" not in properties:
        return jvm.java.sql.DriverManager.getConnection(url, settings)
    return reduce(getattr, properties["driver"].split("."), jvm)().connect(url, settings)


def jdbc_append_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None, text: str = "VARCHAR(255)") -> None:
    """Append to each named database table the rows whose ``id`` it does not hold yet,
    all in one transaction; missing tables are made, with text columns of type ``text``.

    Executors write to new staging tables, where a task that runs again may leave its
    rows twice.  The database then picks the distinct new ones itself, so no stored row
    travels to Spark.  A run that stops before that changes no table and
    leaves its staging tables behind."""
    properties = dict(properties or {})
    spark = next(iter(tables.values())).sparkSession
    staged = {table: f"staged_{uuid.uuid4().hex[:16]}" for table in tables}
    connection = _connect(spark, url, properties)
    try:
        quote = connection.getMetaData().getIdentifierQuoteString()
        for table, rows in tables.items():
            types = ", ".join(f"`{f.name}` {text}" for f in rows.schema.fields if isinstance(f.dataType, StringType))
            for name, some in ((table, spark.createDataFrame([], rows.schema)), (staged[table], rows)):
                # appending no rows makes a missing table and leaves any other as it is
                some.write.format("jdbc").options(url=url, dbtable=name, createTableColumnTypes=types, **properties).mode("append").save()
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for table, rows in tables.items():
            columns = ", ".join(f"{quote}{c}{quote}" for c in rows.columns)
            statement.executeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staged[table]} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{quote}id{quote} = s.{quote}id{quote})")
        connection.commit()
        for name in staged.values():
            statement.executeUpdate(f"DROP TABLE {name}")
        connection.commit()
    finally:
        if not connection.getAutoCommit():
            connection.rollback()
        connection.close()


def jdbc_append_new(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append the rows whose ``id`` the database table does not hold yet."""
    jdbc_append_tables({table: rows}, url, properties)

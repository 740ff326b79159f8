"""Source tables: parquet folders or files with declared schemas, or JDBC tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from traintrack import schemas as S


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one table; the nine sources with their declared schema, others as stored."""
    path = table_path(source_dir, name)
    if name in S.SOURCE_COLUMNS:
        return spark.read.schema(S.source_schema(name)).parquet(path)
    if name == "training_messages":
        return spark.read.schema(S.LOG_SCHEMA).parquet(path)
    return spark.read.parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads a relational table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds come from one small min/max query, so no single connection
    streams the whole table.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    return (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=str(lo),
            upperBound=str(hi),
            numPartitions=str(num_partitions),
            **props,
        )
        .load()
    )


def read_jdbc_query(spark: SparkSession, url: str, sql_text: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Runs a query in the source database itself (its own dialect) and reads the result.

    The database does the joins; use it when the sources should not be
    copied out first. The read is a single connection, so prefer
    :func:`read_jdbc_table` for large tables joined in Spark.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.format("jdbc").options(url=url, query=sql_text, **props).load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 5000, properties: dict[str, str] | None = None) -> None:
    """Writes rows to a relational table in batches of ``batch_size`` per statement."""
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {})).mode(mode).save()


class Sources:
    """The tables of one source folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def stream(self, name: str) -> DataFrame:
        """A source table as a stream of its files, from the first one.

        Streams take a single file only by a pattern, so the name is given as one.
        """
        return self.spark.readStream.schema(S.source_schema(name)).parquet(self.path(f"{{{name}}}"))

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    @cached_property
    def registration(self) -> DataFrame:
        return self.table("registration")

    @cached_property
    def province(self) -> DataFrame:
        return self.table("province")

    @cached_property
    def district(self) -> DataFrame:
        return self.table("district")

    @cached_property
    def facility(self) -> DataFrame:
        return self.table("facility")

    @cached_property
    def stakeholders(self) -> DataFrame:
        return self.table("stakeholders")

    @cached_property
    def pre_test(self) -> DataFrame:
        return self.table("pre_test")

    @cached_property
    def post_test(self) -> DataFrame:
        return self.table("post_test")

    @cached_property
    def manager_test(self) -> DataFrame:
        return self.table("manager_test")

    @cached_property
    def manager_post_test(self) -> DataFrame:
        return self.table("manager_post_test")

    @cached_property
    def training_messages(self) -> DataFrame:
        return self.table("training_messages")

    @cached_property
    def capacity_building(self) -> DataFrame:
        return self.table("capacity_building")

    @cached_property
    def load_batches(self) -> DataFrame:
        return self.table("load_batches")

    def tests(self) -> dict[str, DataFrame]:
        """The four test tables by their short test label."""
        return {
            "pre": self.pre_test,
            "post": self.post_test,
            "manager_pre": self.manager_test,
            "manager_post": self.manager_post_test,
        }


def sql_type_name(dt) -> str:
    """SQL name of a Spark type, such as bigint, string or timestamp_ntz."""
    return dt.simpleString()


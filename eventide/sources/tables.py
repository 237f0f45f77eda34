"""Table sources: Parquet tables in a folder, catalog tables and SQL results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_folder_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Name Parquet tables of a folder as session views, read in place."""
    for name in names:
        read_parquet_table(spark, folder, name).createOrReplaceTempView(name)


@dataclass(frozen=True)
class TableRef:
    """A warehouse table named in three parts: project, dataset and table.

    Spark's session catalog has databases and tables, so the project and
    dataset together name the database: ``<project>_<dataset>.<table>``."""

    project: str
    dataset: str
    table: str

    @classmethod
    def parse(cls, spec: str) -> "TableRef":
        """``project:dataset.table`` or ``project.dataset.table``."""
        project, _, rest = spec.replace(":", ".", 1).partition(".")
        dataset, _, table = rest.partition(".")
        if not (project and dataset and table):
            raise ValueError(f"expected project:dataset.table, got {spec!r}")
        return cls(project, dataset, table)

    @property
    def database(self) -> str:
        return f"{self.project}_{self.dataset}"

    @property
    def name(self) -> str:
        return f"`{self.database}`.`{self.table}`"


def read_table(spark: SparkSession, ref: TableRef) -> DataFrame:
    """Scan a whole catalog table."""
    return spark.table(ref.name)


def read_query(spark: SparkSession, sql: str) -> DataFrame:
    """Use the result of a SQL query, passed through unchanged, as a source."""
    return spark.sql(sql)

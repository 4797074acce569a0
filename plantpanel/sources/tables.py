"""Access to the raw input tables, stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLANT_LOCATIONS = "plant_locations"
CAPACITY_RECORDS = "capacity_records"
GENERATION_RECORDS = "generation_records"
CODE_SHEET_ROWS = "code_sheet_rows"
SHALE_SCORES = "shale_scores"
COUNTY_ADJACENCY = "county_adjacency"


class RawTables:
    """The study's raw tables in ``folder``: ``<folder>/<name>.parquet`` each.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def plant_locations(self) -> DataFrame:
        return self.table(PLANT_LOCATIONS)

    @property
    def capacity_records(self) -> DataFrame:
        return self.table(CAPACITY_RECORDS)

    @property
    def generation_records(self) -> DataFrame:
        return self.table(GENERATION_RECORDS)

    @property
    def code_sheet_rows(self) -> DataFrame:
        return self.table(CODE_SHEET_ROWS)

    @property
    def shale_scores(self) -> DataFrame:
        return self.table(SHALE_SCORES)

    @property
    def county_adjacency(self) -> DataFrame:
        return self.table(COUNTY_ADJACENCY)

"""Typed scans of the input tables.

Each table lives at ``<base_dir>/<name>.parquet``. The reader selects the
declared columns with their declared types; Catalyst removes no-op casts and
prunes every column a downstream plan does not use, so a two-column query
reads two columns from Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.schemas import INPUT_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table and bind it to its declared schema."""
    schema = INPUT_TABLES[name]
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Inputs:
    """Lazily bound input tables of one data folder.

    ``overrides`` replaces a table by a DataFrame, which is how a refresh job
    rebuilds models over merged raw tables.
    """

    spark: SparkSession
    base_dir: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.base_dir, name)

    @property
    def player_docs(self) -> DataFrame:
        return self.table("player_docs")

    @property
    def raw_players(self) -> DataFrame:
        return self.table("raw_players")

    @property
    def raw_season_stats(self) -> DataFrame:
        return self.table("raw_season_stats")

    @property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @property
    def award_winners(self) -> DataFrame:
        return self.table("award_winners")

    @property
    def cup_champions(self) -> DataFrame:
        return self.table("cup_champions")

    @property
    def cohort_members(self) -> DataFrame:
        return self.table("cohort_members")

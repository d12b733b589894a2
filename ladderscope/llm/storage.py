"""Intermediate tables of one run, written below the cluster's shared folder.

A written table cuts the lineage and outlives executors: when one is lost, later stages
read the table again instead of repeating the work, and rows cannot come out differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderscope import session
from ladderscope.sources.tables import replace_table


class RunFolder:
    """A fresh folder for the tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.root = session.new_run_root(spark, job)
        self._tables = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of the run and return the stored rows."""
        self._tables += 1
        return replace_table(df, self.root, f"{self._tables:02d}-{name}")

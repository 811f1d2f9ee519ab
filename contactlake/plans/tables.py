"""The input tables of a load, and the zones derived from them in memory.

``CallTables`` reads the tables that describe a landing folder (``deliveries``
and ``call_records``) and the reporting table's current rows
(``served_calls``) from a folder of Parquet tables, and derives the loaded
rows, Silver and Gold lazily. Each job builds its plan from these, so every
report grows with the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactlake.operators.enrich import enrich, silver
from contactlake.operators.summarize import gold_summary
from contactlake.rules import DEFAULT_RULES, CallRules
from contactlake.sources.landing import loaded_rows, read_table


class CallTables:
    def __init__(self, spark: SparkSession, tables_dir: str, rules: CallRules = DEFAULT_RULES):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rules = rules

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @property
    def call_records(self) -> DataFrame:
        return self.table("call_records")

    @property
    def served_calls(self) -> DataFrame:
        return self.table("served_calls")

    @property
    def agent_sessions(self) -> DataFrame:
        return self.table("agent_sessions")

    @property
    def db_settings(self) -> DataFrame:
        return self.table("db_settings")

    def loaded(self) -> DataFrame:
        """Loaded rows: every line of the deliveries the load takes."""
        return loaded_rows(self.deliveries, self.call_records)

    def enriched(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Loaded rows with dimensions and measures, plus the ``keep`` columns."""
        return enrich(self.loaded(), keep=keep, rules=self.rules)

    def silver(self) -> DataFrame:
        return silver(self.loaded(), rules=self.rules)

    def gold(self) -> DataFrame:
        return gold_summary(self.silver())


class StoredLake:
    """The stored zones of a lake root, for reports that should not re-derive Silver.

    Every report operator takes a Silver (or Gold) DataFrame, so the same
    reports run on stored zones: already parsed, partitioned by month (a
    filter on ``idmes`` prunes partitions) and read column by column.
    """

    def __init__(self, spark: SparkSession, lake_root: str):
        self.spark = spark
        self.lake_root = lake_root

    def bronze(self) -> DataFrame:
        """Stored Bronze rows of the staying deliveries."""
        from contactlake.plans.lake import bronze_rows

        return bronze_rows(self.spark, self.lake_root)

    def silver(self) -> DataFrame:
        from contactlake.plans import zones

        return zones.read_silver(self.spark, self.lake_root)

    def gold(self) -> DataFrame:
        from contactlake.plans import zones

        return zones.read_gold(self.spark, self.lake_root)

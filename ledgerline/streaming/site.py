"""A site: one root folder holding a pipeline's landing files, tables and checkpoints.

Main and standby sites have the same layout, so one code path serves both::

    <root>/landing/                 landing CSV files
    <root>/tables/bronze_txn/       version=N folders (see VersionedTable)
    <root>/tables/silver_txn/
    <root>/tables/gold_txn_live/
    <root>/tables/gold_txn_window/
    <root>/tables/gold_txn_unique/
    <root>/tables/fraud_alerts/
    <root>/tables/burst_alerts/
    <root>/tables/quarantine_txn/
    <root>/tables/offset_tracker/   recovery points (plain Parquet, appended)
    <root>/batch_audit/             one record per committed micro-batch
    <root>/checkpoints/<stream>/    Spark stream checkpoints
    <root>/streams/<stream>/        the version base of each stream run
    <root>/schemas/landing.json     every column name that landing files have had
    <root>/term                     how often the site has started over from copied tables
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from ledgerline import schemas
from ledgerline.streaming.versioned import FileSystem, VersionedTable

TABLE_SCHEMAS = {
    "bronze_txn": schemas.BRONZE_SCHEMA,
    "silver_txn": schemas.SILVER_SCHEMA,
    "gold_txn_live": schemas.GOLD_LIVE_SCHEMA,
    "gold_txn_window": schemas.GOLD_WINDOW_SCHEMA,
    "gold_txn_unique": schemas.GOLD_LIVE_SCHEMA,
    "fraud_alerts": schemas.ALERT_SCHEMA,
    "burst_alerts": schemas.BURST_ALERT_SCHEMA,
    "quarantine_txn": schemas.QUARANTINE_SCHEMA,
}


@dataclass(frozen=True)
class Site:
    """Paths of one site, below ``root``.

    When a site starts over from copied tables, a new ``term`` begins: its
    streams get new names, and with them new checkpoints and audit records.
    """

    name: str
    root: str
    term: int = 0

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str) -> Site:
        """The site in its current term."""
        fs = FileSystem(spark, root)
        return cls(name, root, int(fs.read_text(f"{root}/term")) if fs.exists(f"{root}/term") else 0)

    def next_term(self, spark: SparkSession) -> Site:
        FileSystem(spark, self.root).write_text(f"{self.root}/term", str(self.term + 1))
        return replace(self, term=self.term + 1)

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def audit(self) -> str:
        return f"{self.root}/batch_audit"

    @property
    def tracker(self) -> str:
        return f"{self.tables}/offset_tracker"

    @property
    def schema_location(self) -> str:
        return f"{self.root}/schemas/landing.json"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def stream_meta(self, stream: str) -> str:
        return f"{self.root}/streams/{stream}"

    def stream_name(self, layer: str) -> str:
        return f"{self.name}_{layer}" + (f"_{self.term}" if self.term else "")

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        return VersionedTable(spark, f"{self.tables}/{name}", TABLE_SCHEMAS[name])

    def declare_tables(self, spark: SparkSession) -> None:
        """Create every table folder if missing, so each reads as empty before its first write."""
        for name in TABLE_SCHEMAS:
            self.table(spark, name).create()
        self.table(spark, "bronze_txn").fs.mkdirs(self.landing)

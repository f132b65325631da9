"""Deployment configuration: table locations and load rules, read from a TOML file."""

import os
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardbook import schemas
from wardbook.plans.crawl.load import CrawlConfig
from wardbook.plans.market.estimates import DAILY_SUMMARIES_SCHEMA
from wardbook.plans.quality.rules import INVALID_ROWS_SCHEMA
from wardbook.plans.warehouse.cleaning import LoadConfig
from wardbook.plans.warehouse.load import Warehouse
from wardbook.sources.database import DatabaseTable
from wardbook.sources.folders import Folder
from wardbook.sources.inputs import INPUT_SCHEMAS
from wardbook.sources.landing import LandedPages
from wardbook.sources.tables import ConnectorTable, ParquetTable, Table

RESULT_SCHEMAS = {
    "house": schemas.HOUSE_SCHEMA,
    "house_analysis": schemas.HOUSE_ANALYSIS_SCHEMA,
    "analysis_history": schemas.ANALYSIS_HISTORY_SCHEMA,
    "history_loads": schemas.WAREHOUSE_LOADS_SCHEMA,
    "house_export": schemas.HOUSE_SCHEMA,
    "compacted_listings": schemas.RAW_LISTINGS_SCHEMA,
    "faulty_rows": INVALID_ROWS_SCHEMA,
    "daily_summaries": DAILY_SUMMARIES_SCHEMA,
}
# A data folder's stored_analysis input corresponds to a deployment's house_analysis table.
TABLE_SCHEMAS = {
    name: schema for name, schema in INPUT_SCHEMAS.items() if name != "stored_analysis"
} | RESULT_SCHEMAS


@dataclass(frozen=True)
class Deployment:
    """The settings of one installation. See ``deployment.example.toml`` for all of them."""

    spark: SparkSession
    work_folder: str
    """Location of journals, streaming checkpoints, and result tables that have no config entry."""

    tables: Mapping[str, Mapping[str, object]] = field(default_factory=dict, repr=False)
    rules: LoadConfig = LoadConfig()
    crawl: CrawlConfig = CrawlConfig()
    files_per_batch: int = 1000
    every: str | None = None
    """Streaming trigger interval. If unset, a stream stops after processing all available files."""

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Deployment":
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        rules = settings.pop("rules", {})
        crawl = settings.pop("crawl", {})
        _validate_known_names(
            "settings", settings, [setting.name for setting in fields(cls)]
        )
        _validate_known_names(
            "rules", rules, [rule.name for rule in fields(LoadConfig)]
        )
        _validate_known_names(
            "crawl rules", crawl, [rule.name for rule in fields(CrawlConfig)]
        )
        _validate_known_names("tables", settings.get("tables", {}), TABLE_SCHEMAS)
        return cls(
            spark, rules=LoadConfig(**rules), crawl=CrawlConfig(**crawl), **settings
        )

    @property
    def work(self) -> Folder:
        return Folder(self.spark, self.work_folder)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.table("house"), self.table("house_analysis"), self.rules)

    def table(self, name: str) -> Table | LandedPages:
        """Build a table from its config entry, expanding ``${NAME}`` environment variables in the values."""
        if name in self.tables:
            return self._described(
                name, TABLE_SCHEMAS[name], _expand_env_vars(self.tables[name])
            )
        if name in RESULT_SCHEMAS:
            return ParquetTable(self.work / name, RESULT_SCHEMAS[name], "list_time")
        raise ValueError(f"the settings have no [tables.{name}]")

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a streaming DataFrame."""
        table = self.table(name)
        if not isinstance(table, ParquetTable | LandedPages):
            raise ValueError(f"{name} must be kept in files to be read as a stream")
        return table.read_stream(self.files_per_batch)

    def _described(
        self, name: str, schema: StructType, table_config: dict
    ) -> Table | LandedPages:
        match table_config:
            case {"format": connector, **options}:
                return ConnectorTable(self.spark, schema, connector, options)
            case {"url": _}:
                return DatabaseTable(
                    self.spark, schema, table_config.pop("dbtable", name), table_config
                )
            case {"landing": path} if name == "listing_pages":
                return LandedPages(Folder(self.spark, path))
            case {"path": path}:
                return ParquetTable(
                    Folder(self.spark, path),
                    schema,
                    "list_time" if table_config.get("by_day") else None,
                )
        raise ValueError(f"[tables.{name}] needs a path, a url or a format")


def _validate_known_names(
    kind: str, names: Iterable[str], known_names: Iterable[str]
) -> None:
    if unknown := set(names).difference(known_names):
        raise ValueError(f"unknown {kind}: {', '.join(sorted(unknown))}")


def _expand_env_vars(table_config: Mapping[str, object]) -> dict:
    try:
        expanded = {
            key: Template(value).substitute(os.environ)
            for key, value in table_config.items()
            if isinstance(value, str)
        }
    except KeyError as missing:
        raise ValueError(f"the environment variable {missing} isn't set") from None
    return {**table_config, **expanded}

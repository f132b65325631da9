"""Input tables in a data directory, each stored as ``NAME.parquet`` (a single file or a directory of files)."""

from pyspark.sql import DataFrame, SparkSession

from wardbook import schemas
from wardbook.sources.folders import Folder
from wardbook.sources.tables import ParquetTable

INPUT_SCHEMAS = {
    "raw_listings": schemas.RAW_LISTINGS_SCHEMA,
    "listing_pages": schemas.LISTING_PAGES_SCHEMA,
    "ad_sightings": schemas.AD_SIGHTINGS_SCHEMA,
    "warehouse_loads": schemas.WAREHOUSE_LOADS_SCHEMA,
    "ward_info": schemas.WARD_INFO_SCHEMA,
    "districts": schemas.DISTRICTS_SCHEMA,
    "stored_analysis": schemas.HOUSE_ANALYSIS_SCHEMA,
}


def input_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    return ParquetTable(
        Folder(spark, str(data_dir)) / f"{name}.parquet", INPUT_SCHEMAS[name]
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return input_table(spark, data_dir, name).read()

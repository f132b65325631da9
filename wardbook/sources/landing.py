"""Landing zone for raw listing service responses, saved by a fetcher as one file per request."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, substring_index
from pyspark.sql.streaming import DataStreamReader

from wardbook.functions.dates import to_utc_ntz
from wardbook.schemas import INT, LISTING_PAGES_SCHEMA, LONG, STRING, build_schema
from wardbook.sources.folders import Folder

_FILE_SCHEMA = build_schema(
    value=STRING, crawl_id=LONG, region_v2=LONG, area_v2=LONG, page_no=INT
)


@dataclass(frozen=True)
class LandedPages:
    """Files named ``crawl_id=C/region_v2=R/area_v2=A/page_no=N/PAGE_ID.json``, read as rows of listing_pages.

    Each file contains one unmodified response, and its modification time is the fetch time. The fetcher
    must give a file its final name only once it is fully written. Empty files are treated as not fetched.
    """

    folder: Folder

    def read(self) -> DataFrame:
        return self._pages(self.folder.spark.read)

    def read_stream(self, files_per_batch: int) -> DataFrame:
        return self._pages(
            self.folder.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )

    def _pages(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files_df = reader.schema(_FILE_SCHEMA).text(
            self.folder.path, wholetext=True, pathGlobFilter="*.json"
        )
        derived_columns = {
            "page_id": substring_index("_metadata.file_name", ".", 1).cast("long"),
            "fetched_at": to_utc_ntz("_metadata.file_modification_time"),
            "payload": col("value"),
        }
        return files_df.withColumns(derived_columns).select(*LISTING_PAGES_SCHEMA.names)

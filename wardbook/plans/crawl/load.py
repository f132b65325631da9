"""Incrementally load ads from crawled pages into the raw table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, desc

from wardbook.functions.columns import bind
from wardbook.functions.dates import is_after, epoch_ms_to_date, is_on_or_after
from wardbook.operators.ordering import top_n_per_group
from wardbook.plans.crawl.cleaning import clean_ads
from wardbook.plans.crawl.pages import extract_ads
from wardbook.sources.folders import Folder
from wardbook.sources.journal import journalled_run
from wardbook.sources.scratch import checkpoint
from wardbook.sources.tables import Table

POSTING_KEYS = ["ad_id", "list_time"]


@dataclass(frozen=True)
class CrawlConfig:
    """Settings that control which ads a load reads."""

    zone: str = "UTC"
    """Time zone used to derive posting dates."""

    skip_old_pages: bool = False
    """Skip parsing pages fetched before the watermark. Assumes no ad is fetched before it is posted."""

    def ads_from(self, watermark: date | None, pages: DataFrame) -> DataFrame:
        """Return cleaned ads dated on or after ``watermark``."""
        if self.skip_old_pages:
            # A local day may start on the previous UTC date.
            pages = pages.filter(is_on_or_after(date_add("fetched_at", 1), watermark))

        def is_recent(list_time: Column) -> Column:
            return bind(
                list_time,
                lambda epoch_ms: is_on_or_after(
                    epoch_ms_to_date(epoch_ms, self.zone), watermark
                ),
            )

        return clean_ads(extract_ads(pages, is_recent), self.zone)


def load_new_days(
    pages: DataFrame,
    raw_table: Table,
    journal: Folder,
    config: CrawlConfig = CrawlConfig(),
) -> date | None:
    """Append every ad occurrence dated after the watermark (the raw table's latest date) and return that watermark.

    If the table is empty, all ads are loaded. Late-arriving ads on the watermark date are skipped;
    use ``load_late_ads`` to include them. Resuming an interrupted run appends only the missing rows.
    """
    raw_table.create()
    with journalled_run(journal, raw_table.last_day) as run:
        is_new = is_after("list_time", run.mark)
        new_ads = raw_table.as_stored(config.ads_from(run.mark, pages).filter(is_new))
        raw_table.append(
            new_ads.exceptAll(raw_table.read_from(run.mark).filter(is_new))
            if run.resumed
            else new_ads
        )
    return run.mark


def load_late_ads(
    pages: DataFrame,
    raw_table: Table,
    journal: Folder,
    config: CrawlConfig = CrawlConfig(),
) -> DataFrame:
    """Append missing postings dated on or after the raw table's latest date, and return the appended rows.

    Deduplicates by ad and date, keeping the most recently fetched record. Ads without an id are
    dropped, since there is no way to check whether they are already loaded.
    """
    raw_table.create()
    with journalled_run(journal, raw_table.last_day) as run:
        ads = config.ads_from(run.mark, pages).dropna(subset="ad_id")
        newest_first = [desc("fetched_at"), desc("page_id"), desc("ad_position")]
        latest_ads = top_n_per_group(ads, POSTING_KEYS, newest_first, 1, "place").drop(
            "place"
        )
        loaded_keys = raw_table.read_from(run.mark).select(*POSTING_KEYS).distinct()
        new_ads = checkpoint(latest_ads.join(loaded_keys, POSTING_KEYS, "anti"))
        raw_table.append(new_ads)
    return new_ads

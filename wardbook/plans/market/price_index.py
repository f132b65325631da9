"""Mix-adjusted price index that controls for changes in the ward and category composition of offers.

The model is log(unit price) = segment fixed effect + month fixed effect, fitted per region by least
squares. Given the month effects, a segment's effect is the mean of its residuals. Substituting that
into the normal equations leaves one equation per month, whose coefficients are sums over the
segments. Spark computes the sums, reducing the problem to a months-by-months linear system per
region, regardless of the number of offers or segments.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, ln, struct

from wardbook.plans.market.offers import get_monthly_offers

SEGMENT_KEYS = ["region_v2", "area_v2", "ward", "category"]
# With each ad as its own segment, only ads that are renewed in a later month affect the index.
REPEAT_OFFER_KEYS = [*SEGMENT_KEYS, "ad_id"]
# Unit prices outside this range, in millions per square metre, are treated as data entry errors.
VALID_UNIT_PRICE_RANGE = (1.0, 1000.0)


def compute_monthly_index(
    raw: DataFrame, segment_keys: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Compute the price index per region and month, with the first month as base 100.

    The index is null for months that are not connected to the base month through shared segments.
    """

    # Nested so that it is pickled by value and the executors don't need this package installed.
    def solve_region(equations: pd.DataFrame) -> pd.DataFrame:
        diagonal = equations[
            equations["list_month"] == equations["other_month"]
        ].sort_values("list_month")
        overlap = (
            equations.pivot(index="list_month", columns="other_month", values="overlap")
            .fillna(0)
            .to_numpy()
        )
        connected = np.arange(len(diagonal)) == 0
        while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
            connected = reachable
        free_idx = np.flatnonzero(connected)[1:]
        matrix = np.diag(diagonal["offers"].to_numpy(float)) - overlap
        effects = np.where(connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            matrix[np.ix_(free_idx, free_idx)], diagonal["excess"].to_numpy()[free_idx]
        )
        return diagonal[["region_v2", "list_month", "offers"]].assign(
            price_index=100 * np.exp(effects)
        )

    by_region = _build_month_equations(raw, segment_keys).groupBy("region_v2")
    return by_region.applyInPandas(
        solve_region,
        "region_v2 bigint, list_month date, offers bigint, price_index double",
    )


def _build_month_equations(raw: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Build the normal equation terms, with one row per region and pair of months that share a segment.

    ``offers`` and ``excess`` are only meaningful on the diagonal, where the two months are equal.
    """
    segment_months = (
        get_monthly_offers(raw)
        .where(col("unit_price").between(*VALID_UNIT_PRICE_RANGE))
        .groupBy(*segment_keys, "list_month")
        .agg(count("*").alias("offers"), F.sum(ln("unit_price")).alias("level_sum"))
    )
    # A segment has one row per month, so the number of months bounds its window partition and collected list.
    segment_window = Window.partitionBy(*segment_keys)
    share = col("offers") / F.sum("offers").over(segment_window)
    month_struct = struct(
        col("list_month").alias("other_month"), col("offers").alias("other_offers")
    )
    terms = segment_months.select(
        "region_v2",
        "list_month",
        "offers",
        share.alias("share"),
        (col("level_sum") - share * F.sum("level_sum").over(segment_window)).alias(
            "excess"
        ),
        collect_list(month_struct).over(segment_window).alias("months"),
    )
    return (
        terms.select("*", inline("months"))
        .groupBy("region_v2", "list_month", "other_month")
        .agg(
            F.sum(col("share") * col("other_offers")).alias("overlap"),
            F.sum("offers").alias("offers"),
            F.sum("excess").alias("excess"),
        )
    )

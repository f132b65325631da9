"""Outlier detection for unit prices within a local market, such as prices entered in the wrong unit.

These errors are multiplicative, so all deviations are measured on the logarithm of the unit price.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    ln,
    sqrt,
)

from wardbook.operators.joins import Lookup, join_lookup
from wardbook.operators.quantiles import exact_median
from wardbook.plans.market.offers import (
    LOCAL_MARKET_KEYS,
    OFFER_COLUMNS,
    get_distinct_offers,
)
from wardbook.sources.scratch import checkpoint, written

# Log differences below this value are treated as floating-point error.
EPSILON = 1e-9


def find_outlier_offers(
    raw: DataFrame, threshold: float = 5.0, min_offers: int = 10
) -> DataFrame:
    """Return the offers more than ``threshold`` median absolute deviations (MAD) from their local market's median."""
    offers = checkpoint(get_distinct_offers(raw))
    medians = exact_median(
        offers, LOCAL_MARKET_KEYS, ln("unit_price"), "centre", count="offers"
    )
    with_medians = join_lookup(
        offers, medians.filter(col("offers") >= min_offers), LOCAL_MARKET_KEYS
    )
    deviation = ln("unit_price") - col("centre")
    market_mads = exact_median(
        with_medians, LOCAL_MARKET_KEYS, F.abs(deviation), "spread"
    ).filter(col("spread") >= EPSILON)
    scored = join_lookup(with_medians, market_mads, LOCAL_MARKET_KEYS).withColumn(
        "score", deviation / col("spread")
    )
    return scored.filter(F.abs("score") > threshold).select(
        *OFFER_COLUMNS, "unit_price", "score"
    )


def sigma_clip_prices(raw: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Summarise each local market's unit prices after iteratively sigma-clipping outliers until none remain.

    Offers are pre-aggregated once into counts per market and unit price. Each iteration carries forward
    only the remaining rows of markets that haven't converged, so iterations get progressively cheaper.
    """
    log_price = col("level")
    weight = col("copies")
    mean = F.sum(log_price * weight) / F.sum(weight)
    # Derive the weighted variance from Spark's covariances, which stay numerically stable when the mean is large.
    variance = (
        covar_pop(log_price * weight, log_price) - mean * covar_pop(weight, log_price)
    ) / avg(weight)
    metrics = [
        F.sum(weight).alias("kept_offers"),
        (F.sum(col("unit_price") * weight) / F.sum(weight)).alias("mean_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        mean.alias("centre"),
        greatest(F.max(log_price) - mean, mean - F.min(log_price)).alias("farthest"),
        (num_stddevs * sqrt(greatest(variance, lit(0.0))) + EPSILON).alias("tolerance"),
    ]
    has_outliers = coalesce(col("farthest") > col("tolerance"), lit(False))
    in_next_iteration = has_outliers & (
        F.abs(log_price - col("centre")) <= col("tolerance")
    )

    price_counts = (
        get_distinct_offers(raw)
        .groupBy(*LOCAL_MARKET_KEYS, "unit_price")
        .agg(count("*").alias("copies"))
    )
    prices = checkpoint(price_counts.withColumn("level", ln("unit_price")))
    retained_columns = [*prices.columns, "offers"]
    iteration_stats = [
        Lookup(
            prices.groupBy(*LOCAL_MARKET_KEYS).agg(
                F.sum(weight).alias("offers"), *metrics
            ),
            LOCAL_MARKET_KEYS,
        )
    ]
    while iteration_stats[-1].size:
        prices = written(
            iteration_stats[-1]
            .attach(prices.drop("offers"))
            .filter(in_next_iteration)
            .select(*retained_columns)
        )
        iteration_stats.append(
            Lookup(
                prices.groupBy(*LOCAL_MARKET_KEYS, "offers").agg(*metrics),
                LOCAL_MARKET_KEYS,
            )
        )

    converged = [
        stats.table.filter(~has_outliers).withColumn("rounds", lit(iteration))
        for iteration, stats in enumerate(iteration_stats)
    ]
    return reduce(DataFrame.unionByName, converged).select(
        *LOCAL_MARKET_KEYS,
        "offers",
        "kept_offers",
        "rounds",
        "mean_unit_price",
        "min_unit_price",
        "max_unit_price"
    )

"""Ranks ads by how likely they are to be bait or fake listings.

There are no labels, so scoring is unsupervised, as in outlier detection with empirical cumulative
distributions (Li et al., "ECOD", 2022). Each risk signal is scored by its tail probability: the rarer
the value, the higher the score. The score takes the maximum within each signal group and sums the
groups, so an ad with anomalous price, location and text outranks one that is merely very cheap.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    length,
    lit,
    ln,
    log2,
    max_by,
    percentile_approx,
    regexp_extract,
    struct,
    translate,
    when,
    zeroifnull,
)

from wardbook.functions.geo import distance_m, is_valid_point
from wardbook.functions.numbers import is_positive, positive_or_null
from wardbook.functions.text import fingerprint
from wardbook.operators.joins import join_lookup
from wardbook.operators.ordering import SlicedGroups
from wardbook.operators.skew import ensure_min_parallelism
from wardbook.plans.market.offers import is_offer, unit_price
from wardbook.plans.warehouse.analysis import WARD_KEYS
from wardbook.sources.scratch import checkpoint

RISK_SIGNALS = {
    "price_evidence": ("underpriced", "price_swing"),
    "place_evidence": ("off_centre", "wandering_pin"),
    "text_evidence": ("copied_text", "misstated_size"),
    "seller_evidence": ("back_after_sale", "constant_renewal", "seller_underprices"),
}
# A signal value reached by this fraction of ads scores zero evidence. Each halving of the fraction adds 1.
COMMON_SIGNAL_THRESHOLD = 0.1
# Signal values are binned on a log scale, which bounds the size of the frequency table.
BINS_PER_DOUBLING = 16
# Prior weight, in ads, used to shrink a segment's median price towards its parent segment's price.
PRIOR_ADS = 2
# Bait must be plausible. Deviations below this range are treated as rounding, and those above it as typos.
PLAUSIBLE_FACTOR_RANGE = (1.05, 20)
# Matches "74m2" or "90,4 m²" in a title.
SIZE_PATTERN = r"(?i)(?<![0-9.,])([0-9]+(?:[.,][0-9]{1,2})?)\h*m[2²]"


def compute_suspicion_scores(raw: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return each ad's 1-based rank, score from 0 to 1, ``main_reason`` and evidence per signal group.

    An implausible price or size does not count as evidence of bait and is flagged as a ``suspected_typing_error``.
    """
    ads = checkpoint(compute_risk_signals(raw, sightings))
    signal = col("sign")
    evidence = col("evidence")
    evidence_by_ad = (
        _score_rare_signals(ads)
        .groupBy("ad_id")
        .agg(
            max_by(signal, struct(evidence, signal)).alias("main_reason"),
            *[
                F.max(when(signal.isin(*signals), evidence)).alias(group)
                for group, signals in RISK_SIGNALS.items()
            ],
        )
    )
    score = 1 - F.pow(0.5, sum(map(col, RISK_SIGNALS)) / len(RISK_SIGNALS))
    scored = (
        ads.join(evidence_by_ad, "ad_id", "left")
        .fillna(0.0, list(RISK_SIGNALS))
        .select(
            "ad_id",
            "account_id",
            score.alias("suspicion_score"),
            "main_reason",
            *RISK_SIGNALS,
            "suspected_typing_error",
        )
    )
    ordered = SlicedGroups.of(scored, [], [desc("suspicion_score"), "ad_id"])
    return ordered.with_running_total("suspicion_rank", lit(1)).rows.select(
        "suspicion_rank", *scored.columns
    )


def compute_risk_signals(raw: DataFrame, sightings: DataFrame) -> DataFrame:
    """Compute the risk signals for each ad. Higher is riskier, and 0 or null means the signal is absent."""
    ads = _with_market_deviations(_summarise_ads(raw))
    seller_stats = ads.groupBy("account_id").agg(
        F.sum("discount").alias("discounts"), count("*").alias("seller_ads")
    )
    # Sellers may share a description of one property, but the same text can't be accurate in several wards.
    text_stats = ads.dropna(subset="text").groupBy("text")
    text_stats = text_stats.agg(
        count_distinct(*WARD_KEYS).alias("text_wards"),
        F.min("body_length").alias("text_length"),
    )
    ads = join_lookup(
        ads, seller_stats.filter(col("discounts") > 0), ["account_id"], "left"
    )
    ads = join_lookup(ads, text_stats.filter(col("text_wards") > 1), ["text"], "left")
    signals = {
        "underpriced": col("discount"),
        "price_swing": _null_if_implausible(col("swing")),
        "off_centre": col("off_centre"),
        "wandering_pin": col("pin_range"),
        # A coincidental match gets less likely with every character, so short texts get a lower weight.
        "copied_text": col("text_length") * log2("text_wards"),
        "misstated_size": _null_if_implausible(col("size_gap")),
        "back_after_sale": (col("last_on_offer") > col("first_sold")).cast("int"),
        "constant_renewal": col("days_posted") - 1,
        # Leave-one-out mean of the seller's discounts, smoothed with two zero-discount pseudo-observations.
        "seller_underprices": (col("discounts") - zeroifnull("discount"))
        / (col("seller_ads") + 1),
    }
    max_deviation = greatest(F.abs("price_gap"), "size_gap", "swing", lit(0.0))
    return ads.join(_summarise_sightings(sightings), "ad_id", "left").select(
        "ad_id",
        "account_id",
        (max_deviation > math.log(PLAUSIBLE_FACTOR_RANGE[1])).alias(
            "suspected_typing_error"
        ),
        *[value.cast("double").alias(signal) for signal, value in signals.items()],
    )


def _score_rare_signals(ads: DataFrame) -> DataFrame:
    """Return one row per ad and signal (``sign``) with an unusually high value, with its ``evidence`` score."""
    binned = (
        ads.unpivot(
            "ad_id",
            [signal for signals in RISK_SIGNALS.values() for signal in signals],
            "sign",
            "measure",
        )
        .filter(is_positive("measure"))
        .withColumn("grade", floor(log2("measure") * BINS_PER_DOUBLING))
    )
    tail_count = F.sum(count("*")).over(
        Window.partitionBy("sign").orderBy(desc("grade"))
    )
    bin_scores = binned.groupBy("sign", "grade").agg(
        log2(COMMON_SIGNAL_THRESHOLD * ads.count() / tail_count).alias("evidence")
    )
    return join_lookup(
        binned, bin_scores.filter(col("evidence") > 0), ["sign", "grade"]
    )


def _null_if_implausible(log_factor: Column) -> Column:
    return when(log_factor.between(*map(math.log, PLAUSIBLE_FACTOR_RANGE)), log_factor)


def _summarise_ads(raw: DataFrame) -> DataFrame:
    """Return each ad's latest row, with its number of posting days and the spread of its coordinates."""
    stated_size = translate(
        regexp_extract("subject", SIZE_PATTERN, 1), ",", "."
    ).try_cast("double")
    features = {
        "level": when(is_offer(), ln(unit_price())),
        "text": fingerprint("body"),
        "body_length": length("body"),
        "size_gap": F.abs(ln(stated_size) - ln("size")),
        **{
            axis: when(is_valid_point(), col(axis))
            for axis in ("latitude", "longitude")
        },
    }
    enriched = ensure_min_parallelism(raw).dropna(subset="ad_id").withColumns(features)
    ads = enriched.groupBy("ad_id").agg(
        F.max(
            struct("list_time", *features, "account_id", *WARD_KEYS, "category")
        ).alias("latest"),
        count_distinct("list_time").alias("days_posted"),
        distance_m(
            F.min("latitude"), F.min("longitude"), F.max("latitude"), F.max("longitude")
        ).alias("pin_range"),
    )
    return checkpoint(ads.select("ad_id", "latest.*", "days_posted", "pin_range"))


def _with_market_deviations(ads: DataFrame) -> DataFrame:
    """Add each ad's ``discount`` on the typical unit price of its ward and category, and its ``off_centre`` distance.

    The ward median is shrunk towards the district's, which is shrunk towards the category's, so even a ward
    with a single ad has a reference price. The ward centre is the median location of its ads across all categories.
    """
    baselines = None
    for segment_keys in (
        ["category"],
        ["category", "area_v2"],
        ["category", *WARD_KEYS],
    ):
        segment_stats = ads.dropna(subset="level").groupBy(*segment_keys)
        segment_stats = segment_stats.agg(
            percentile_approx("level", 0.5).alias("median"), count("*").alias("ads")
        )
        smoothed_median = col("median")
        if baselines is not None:
            segment_stats = join_lookup(segment_stats, baselines, segment_keys[:-1])
            smoothed_median += (
                (col("usual_level") - smoothed_median)
                * PRIOR_ADS
                / (col("ads") + PRIOR_ADS)
            )
        baselines = segment_stats.select(
            *segment_keys, smoothed_median.alias("usual_level")
        )

    centre_aggs = [
        percentile_approx(axis, 0.5).alias(f"usual_{axis}")
        for axis in ("latitude", "longitude")
    ]
    ads_with_centres = join_lookup(
        ads, ads.groupBy(*WARD_KEYS).agg(*centre_aggs), WARD_KEYS
    )
    price_gap = col("usual_level") - col("level")
    deviations = {
        "price_gap": price_gap,
        "discount": _null_if_implausible(price_gap),
        "off_centre": distance_m(
            "latitude", "longitude", "usual_latitude", "usual_longitude"
        ),
    }
    return checkpoint(
        join_lookup(ads_with_centres, baselines, segment_keys, "left").withColumns(
            deviations
        )
    )


def _summarise_sightings(sightings: DataFrame) -> DataFrame:
    price = positive_or_null("price")
    state = col("state")
    return sightings.groupBy("ad_id").agg(
        (ln(F.max(price)) - ln(F.min(price))).alias("swing"),
        F.min(when(state == "sold", col("fetched_at"))).alias("first_sold"),
        F.max(when(state == "accepted", col("fetched_at"))).alias("last_on_offer"),
    )

"""Entity resolution for property ads with shifted coordinates, rounded sizes, hidden addresses or reworded text.

Blocking keys generate candidate pairs, a logistic regression classifies each pair by the similarity of
its two ads, and matches are grouped into connected components. Blocking and classification are both
trained on ads that include a house or unit number. Those numbers are used only as labels, never as features.
"""

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.functions.geo import distance_m, is_valid_point
from wardbook.functions.numbers import clamp, positive_or_null
from wardbook.functions.text import normalize_key, fingerprint
from wardbook.operators.joins import Lookup, join_lookup
from wardbook.operators.ordering import top_n_per_group, max_per_key
from wardbook.operators.skew import ensure_min_parallelism
from wardbook.plans.models import match_keys
from wardbook.plans.models.match_keys import hash_key, pair_count
from wardbook.plans.models.training import (
    ScoringResult,
    report_metrics,
    save_and_reload_model,
)
from wardbook.plans.places.properties import group_ads
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint, written

# A false positive merges two entire clusters, so the threshold is well above 0.5.
MIN_MATCH_PROBABILITY = 0.8
# One in this many wards is held out from training for evaluation.
HOLDOUT_WARDS = 4
# Initial and maximum number of leaders per block. The number doubles on each iteration.
FIRST_LEADERS, MOST_LEADERS = 2, 64

_MEASURES = ("size", "rooms", "toilets", "floors", "width", "length")
_CODES = (
    "floornumber",
    "direction",
    "balconydirection",
    "furnishing_sell",
    "property_legal_document",
    "account_id",
)


def match_properties(raw: DataFrame, folder: Folder) -> ScoringResult:
    """Return each ad with its ``property_id`` (the lowest ad ID for the same property) and that property's ad count.

    The report includes pairwise precision and recall for labelled ads in the held-out wards, and
    ``learned``, which indicates whether there was enough labelled data to train a classifier.
    """
    ads = checkpoint(extract_ad_details(raw))
    blocking_keys = match_keys.build_blocking_keys(ads)
    shared_keys = checkpoint(match_keys.find_shared_keys(blocking_keys))
    rules = Lookup(match_keys.select_blocking_rules(shared_keys), match_keys.RULE_KEYS)
    members = written(match_keys.get_block_members(blocking_keys, shared_keys, rules))
    ad_lookup = Lookup(
        ads.select(col("ad_id").alias("end"), struct(*ads.columns).alias("ad")), ["end"]
    )
    initial_pairs = (
        _pair_with_leaders(members, FIRST_LEADERS)
        .filter("ad_id > first_ad_id")
        .drop("key")
        .distinct()
    )
    fitted_predicate = _fit_match_predicate(
        checkpoint(compare_ads(initial_pairs, ad_lookup).dropna(subset="label")), folder
    )
    links = find_matching_links(
        members,
        ad_lookup,
        _heuristic_match_predicate() if fitted_predicate is None else fitted_predicate,
    )
    clustered_ads = group_ads(ads, links)
    return report_metrics(
        clustered_ads,
        folder,
        **_evaluate_holdout(clustered_ads.join(ads, "ad_id")),
        learned=fitted_predicate is not None,
    )


def find_matching_links(
    members: DataFrame, ad_lookup: Lookup, is_match: Column
) -> DataFrame:
    """Find ``(ad_id, first_ad_id)`` links among the ``members`` of each block without generating all pairs up front.

    Each iteration picks the lowest ad IDs in a block as leaders and compares the other ads with them.
    The leaders and their matches are then removed from the block. This repeats until all blocks are empty.
    """
    iteration_results, num_leaders = [], FIRST_LEADERS
    while not iteration_results or not members.isEmpty():
        comparisons = compare_ads(_pair_with_leaders(members, num_leaders), ad_lookup)
        is_resolved = (col("ad_id") == col("first_ad_id")) | is_match
        iteration_results.append(
            written(
                comparisons.select(
                    "key", "ad_id", "first_ad_id", is_resolved.alias("leaves")
                )
            )
        )
        member_status = (
            iteration_results[-1]
            .groupBy("key", "ad_id")
            .agg(bool_or("leaves").alias("gone"))
        )
        members = member_status.filter("NOT gone").drop("gone")
        num_leaders = min(2 * num_leaders, MOST_LEADERS)
    return (
        reduce(DataFrame.union, iteration_results)
        .filter("leaves")
        .select("ad_id", "first_ad_id")
    )


def extract_ad_details(raw: DataFrame) -> DataFrame:
    """Extract the attributes used for matching from each ad's latest row, replacing invalid values with null.

    ``home`` identifies the property if the ad has a house or unit number. ``known_home`` is the same
    value, masked to null in the held-out wards.
    """
    normalised_cols = {
        name: normalize_key(name)
        for name in ("street_name", "street_number", "block", "unitnumber")
    }
    street_cols = ["area_v2", "ward", "street_name"]
    unit_key = hash_key("projectid", "block", "unitnumber")
    house_key = hash_key(*street_cols, "street_number")
    detail_cols = {
        **{name: col(name) for name in ("list_time", *_CODES)},
        **{name: positive_or_null(name) for name in ("price", *_MEASURES)},
        **{
            name: when(is_valid_point(), col(name))
            for name in ("latitude", "longitude")
        },
        "street": hash_key(*street_cols),
        "project": col("projectid"),
        "kind": xxhash64(
            "category", "house_type", "apartment_type", "land_type", "commercial_type"
        ),
        "text": fingerprint("body"),
        "home": when(isnotnull("projectid"), unit_key).otherwise(house_key),
        "held_out": pmod(xxhash64("area_v2", "ward"), lit(HOLDOUT_WARDS)) == 0,
    }
    listings = (
        ensure_min_parallelism(raw)
        .dropna(subset="ad_id")
        .withColumns(normalised_cols)
        .withColumns(detail_cols)
    )
    latest_ads = max_per_key(listings, ["ad_id"], list(detail_cols))
    return latest_ads.withColumn("known_home", when(~col("held_out"), col("home")))


def compare_ads(pairs: DataFrame, ad_lookup: Lookup) -> DataFrame:
    """Add comparison features to each candidate pair, and a ``label`` if both properties are known."""
    input_cols = pairs.columns
    for id_col, side in (("ad_id", "one"), ("first_ad_id", "other")):
        pairs = ad_lookup.attach(
            pairs.withColumn("end", col(id_col))
        ).withColumnRenamed("ad", side)
    label = (col("one.known_home") == col("other.known_home")).cast("double")
    features = [
        zeroifnull(expr.cast("double")).alias(name)
        for name, expr in _comparison_features().items()
    ]
    return pairs.select(*input_cols, label.alias("label"), *features)


def _comparison_features() -> dict[str, Column]:
    """Return pairwise comparison features by name. A comparison is null if either ad is missing the value."""
    left, right = col("one"), col("other")
    features = {}
    for name in (*_MEASURES, *_CODES, "street", "text"):
        features[f"same_{name}"] = left[name] == right[name]
        features[f"other_{name}"] = left[name] != right[name]
    for name in ("price", "size"):
        features[f"{name}_gap"] = clamp(F.abs(ln(left[name]) - ln(right[name])), 0, 0.2)
    distance = distance_m(
        left["latitude"], left["longitude"], right["latitude"], right["longitude"]
    )
    return features | {
        "other_exact_size": (left["size"] != right["size"])
        & (left["size"] % 1 > 0)
        & (right["size"] % 1 > 0),
        "days_apart": sqrt(F.abs(datediff(left["list_time"], right["list_time"]))),
        "metres_apart": clamp(distance, 0, 300),
    }


def _pair_with_leaders(members: DataFrame, num_leaders: int) -> DataFrame:
    """Pair each member with its block's ``num_leaders`` lowest ad IDs, keeping pairs with ``ad_id >= first_ad_id``."""
    leaders = top_n_per_group(members, ["key"], ["ad_id"], num_leaders, "place").select(
        "key", "ad_id"
    )
    return join_lookup(members, leaders.toDF("key", "first_ad_id"), ["key"]).filter(
        "ad_id >= first_ad_id"
    )


def _fit_match_predicate(train_df: DataFrame, folder: Folder) -> Column | None:
    """Fit and save the classifier and return it as a match predicate, or return None if either class is missing."""
    if train_df.agg(avg("label")).first()[0] in (None, 0, 1):
        return None
    assembler = VectorAssembler(
        inputCols=list(_comparison_features()), outputCol="features"
    )
    pipeline = Pipeline(
        stages=[
            assembler,
            LogisticRegression(
                regParam=0.003, maxIter=25, threshold=MIN_MATCH_PROBABILITY
            ),
        ]
    )
    model = save_and_reload_model(pipeline.fit(train_df), folder).stages[-1]
    log_odds = sum(
        col(name) * float(weight)
        for name, weight in zip(assembler.getInputCols(), model.coefficients)
    )
    return log_odds + model.intercept > math.log(
        MIN_MATCH_PROBABILITY / (1 - MIN_MATCH_PROBABILITY)
    )


def _heuristic_match_predicate() -> Column:
    """Return the fallback for insufficient training data: similar price and size, and no other conflicting measure."""
    mismatch_flag = greatest(*[f"other_{name}" for name in _MEASURES if name != "size"])
    return (greatest("price_gap", "size_gap") <= 0.05) & (mismatch_flag == 0)


def _evaluate_holdout(clustered_ads: DataFrame) -> dict[str, float | None]:
    holdout_ads = clustered_ads.filter(col("held_out") & isnotnull("home"))
    group_counts = holdout_ads.groupingSets(
        [["home", "property_id"], ["property_id"], ["home"]], "home", "property_id"
    ).count()

    def sum_pairs(condition: Column) -> Column:
        return F.sum(when(condition, pair_count(col("count"))))

    true_positives = sum_pairs(isnotnull("home") & isnotnull("property_id"))
    precision, recall = (
        try_divide(true_positives, sum_pairs(isnull(rolled_up_col)))
        for rolled_up_col in ("home", "property_id")
    )
    return (
        group_counts.agg(precision.alias("precision"), recall.alias("recall"))
        .first()
        .asDict()
    )

"""Imputes missing room counts using a random forest."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    exp,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    regexp_extract,
    zeroifnull,
)

from wardbook.functions.numbers import positive_or_null
from wardbook.functions.text import normalize_key
from wardbook.operators.quantiles import exact_median
from wardbook.operators.skew import ensure_min_parallelism
from wardbook.plans.models.training import (
    ScoringResult,
    in_holdout,
    report_metrics,
    save_and_reload_model,
)
from wardbook.plans.warehouse.cleaning import ROOMLESS_CATEGORIES
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

# "3 phòng ngủ" and "3PN" both mean three bedrooms.
BEDROOMS_PATTERN = r"(?<![0-9])([0-9]{1,2})\h*(?:phòng\h+ngủ|pn\b)"

_MEASURES = (
    "category",
    "size",
    "living_size",
    "toilets",
    "floors",
    "width",
    "price",
    "stated_bedrooms",
)


def build_room_features(raw: DataFrame) -> DataFrame:
    """Return one row per ad with ``known_rooms``, ``first_day`` and log-scaled features.

    Categories without rooms are excluded, and missing features default to 0.
    """
    listings = ensure_min_parallelism(raw).filter(
        isnotnull("ad_id") & ~col("category").isin(*ROOMLESS_CATEGORIES)
    )
    text = normalize_key(concat_ws("\n", "subject", "body"))
    with_bedrooms = listings.withColumn(
        "stated_bedrooms", regexp_extract(text, BEDROOMS_PATTERN, 1).try_cast("double")
    )
    return with_bedrooms.groupBy("ad_id").agg(
        F.max(positive_or_null("rooms")).alias("known_rooms"),
        F.min("list_time").alias("first_day"),
        *[
            zeroifnull(log1p(F.max(positive_or_null(name)))).alias(name)
            for name in _MEASURES
        ],
    )


def fit_rooms_model(train_df: DataFrame) -> PipelineModel:
    """Fit a random forest on the log of the room count, which limits the influence of data entry errors."""
    assembler = VectorAssembler(inputCols=list(_MEASURES), outputCol="features")
    forest = RandomForestRegressor(
        numTrees=8,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.75",
        seed=1,
    )
    return Pipeline(stages=[assembler, forest]).fit(
        train_df.withColumn("label", ln("known_rooms"))
    )


def predict_rooms(model: PipelineModel, ads: DataFrame) -> DataFrame:
    predicted = greatest(F.round(exp("prediction")).try_cast("int"), lit(1)).alias(
        "predicted_rooms"
    )
    return model.transform(ads).select("ad_id", "known_rooms", predicted)


def impute_rooms(raw: DataFrame, folder: Folder) -> ScoringResult:
    """Train on earlier ads, then predict room counts where missing and, for evaluation, in the holdout period."""
    ads = checkpoint(build_room_features(raw))
    is_train = isnotnull("known_rooms") & ~in_holdout("first_day", raw)
    median_rooms = (
        exact_median(ads.filter(is_train), [], "known_rooms", "usual").first().usual
    )
    if median_rooms is None:
        empty_df = ads.select(
            "ad_id", "known_rooms", lit(1).alias("predicted_rooms")
        ).limit(0)
        return report_metrics(empty_df, folder, model_error=None, baseline_error=None)

    def mean_absolute_error(estimate: Column) -> Column:
        return avg(F.abs(estimate - col("known_rooms")))

    predictions = predict_rooms(
        save_and_reload_model(fit_rooms_model(ads.filter(is_train)), folder),
        ads.filter(~is_train),
    )
    model_error, baseline_error = predictions.agg(
        mean_absolute_error(col("predicted_rooms")),
        mean_absolute_error(lit(median_rooms)),
    ).first()
    return report_metrics(
        predictions, folder, model_error=model_error, baseline_error=baseline_error
    )

"""Predicts ad prices from location, size and features.

Fits a ridge regression on log unit price, with a coefficient for every district, ward, street,
project and feature value. Regularization shrinks locations with few samples towards their parent area.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, floor, lit, ln, struct, when

from wardbook.functions.numbers import clamp, positive_or_null
from wardbook.functions.text import normalize_key
from wardbook.operators.joins import Lookup
from wardbook.operators.quantiles import exact_median
from wardbook.plans.market.levels import FEATURES
from wardbook.plans.market.offers import is_offer
from wardbook.plans.models.training import (
    ScoringResult,
    in_holdout,
    report_metrics,
    save_and_reload_model,
)
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

SAMPLE_KEYS = ["ad_id", "list_time", "category", "size", "price"]
# A sample whose unit price differs from its category median by more than this factor is treated as a typo.
IMPLAUSIBLE_FACTOR = 20
# Regularization strength, expressed as a number of pseudo-samples with zero effect.
PRIOR_SAMPLES = 2.0
# Enough hash buckets to keep collisions rare across the streets and projects of a whole country.
NUM_HASH_FEATURES = 2**20

_COUNT_COLUMNS = ("rooms", "toilets", "floors")
_DETAIL_COLUMNS = (
    "region_v2",
    "area_v2",
    "ward",
    "projectid",
    "street_name",
    *_COUNT_COLUMNS,
    *FEATURES,
)


def build_price_samples(raw: DataFrame) -> DataFrame:
    """Deduplicate offers on ``SAMPLE_KEYS``, taking each sample's detail columns from one of its rows."""
    samples = (
        raw.filter(is_offer())
        .groupBy(*SAMPLE_KEYS)
        .agg(F.max(struct(*_DETAIL_COLUMNS)).alias("details"))
    )
    return samples.select(*SAMPLE_KEYS, "details.*").withColumn(
        "street_name", normalize_key("street_name")
    )


def fit_price_model(
    samples: DataFrame, weights: int = NUM_HASH_FEATURES
) -> PipelineModel:
    """Fit on ``samples``, weighted by column ``weight``. Set ``weights`` (hash buckets) well above the location count."""
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=weights)
    ridge = LinearRegression(
        weightCol="weight",
        regParam=PRIOR_SAMPLES / samples.count(),
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
    )
    return Pipeline(stages=[hasher, ridge]).fit(
        samples.withColumns({"terms": _hashed_features(), "label": _log_unit_price()})
    )


def predict_prices(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Add ``predicted_price``, which is always finite and positive and does not use the actual price."""
    predicted_price = exp(clamp(col("prediction") + ln("size"), -700, 700))
    scored = model.transform(samples.withColumn("terms", _hashed_features()))
    return scored.select(*samples.columns, predicted_price.alias("predicted_price"))


def value_newest(
    raw: DataFrame, folder: Folder, weights: int = NUM_HASH_FEATURES
) -> ScoringResult:
    """Train on earlier samples and predict holdout prices, using the category's median unit price as a baseline."""
    samples = checkpoint(build_price_samples(raw))
    is_holdout = in_holdout("list_time", raw)
    training = samples.filter(~is_holdout)
    if training.isEmpty():
        placeholder = samples.select(
            *SAMPLE_KEYS,
            *[
                col("price").alias(f"{prefix}_price")
                for prefix in ("baseline", "predicted")
            ],
        )
        return report_metrics(
            placeholder.limit(0), folder, model_error=None, baseline_error=None
        )

    medians = Lookup(
        exact_median(training, ["category"], col("price") / col("size"), "median"),
        ["category"],
    )
    is_plausible = F.abs(_log_unit_price() - ln("median")) <= math.log(
        IMPLAUSIBLE_FACTOR
    )
    # Give typos a tiny non-zero weight so the model can still be fitted if every sample looks like one.
    weighted = medians.attach(training).withColumn(
        "weight", when(is_plausible, 1.0).otherwise(1e-6)
    )
    model = save_and_reload_model(fit_price_model(weighted, weights), folder)

    scored = predict_prices(model, medians.attach(samples.filter(is_holdout), "left"))
    baseline = col("size") * col("median")
    predictions = checkpoint(
        scored.select(*SAMPLE_KEYS, baseline.alias("baseline_price"), "predicted_price")
    )
    estimates = predictions.unpivot(
        "price", ["predicted_price", "baseline_price"], "kind", "estimate"
    )
    errors = dict(
        exact_median(
            estimates, ["kind"], F.abs(ln("estimate") - ln("price")), "error"
        ).take(2)
    )
    return report_metrics(
        predictions,
        folder,
        model_error=errors.get("predicted_price"),
        baseline_error=errors.get("baseline_price"),
    )


def _log_unit_price() -> Column:
    return ln("price") - ln("size")


def _hashed_features() -> Column:
    """Build the model input: an array of hashed categorical features and feature crosses."""
    size_bucket = floor(ln("size") * 4)
    feature_columns = {
        "category": ["category"],
        "district": ["area_v2"],
        "district_category": ["area_v2", "category"],
        "ward": ["area_v2", "ward"],
        "street": ["area_v2", "ward", "street_name"],
        "project": ["projectid"],
        "size": ["category", size_bucket],
        **{
            name: ["category", floor(clamp(positive_or_null(name), 0, 8))]
            for name in _COUNT_COLUMNS
        },
        **{feature: [feature] for feature in FEATURES},
    }
    return array(
        *[F.hash(lit(name), *columns) for name, columns in feature_columns.items()]
    )

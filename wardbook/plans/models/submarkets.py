"""Clusters offers into submarkets by property size and unit price using k-means."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    ln,
    stddev_pop,
    try_divide,
    zeroifnull,
)

from wardbook.functions.numbers import clamp
from wardbook.plans.market.offers import OFFER_COLUMNS, get_distinct_offers, unit_price
from wardbook.plans.models.training import ScoringResult, report_metrics
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

NUM_SUBMARKETS = 8
# Grid cell width, in standard deviations. K-means runs on weighted grid cells instead of individual offers.
GRID_STEP = 1 / 32

_MODEL_FILENAME = "submarkets.json"


@dataclass(frozen=True)
class Submarkets:
    """Standardisation parameters for log size and log unit price, and cluster centres in the standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, offers: DataFrame, num_clusters: int = NUM_SUBMARKETS) -> "Submarkets":
        moments = [
            array(*[zeroifnull(agg_fn(feature)) for feature in _clustering_features()])
            for agg_fn in (avg, stddev_pop)
        ]
        scaler = cls(*offers.agg(*moments).first(), centres=[[0.0, 0.0]])
        if not any(scaler.deviations):
            return scaler
        scaled_features = scaler.point()
        cells = offers.groupBy(
            *[floor(feature / GRID_STEP) for feature in scaled_features]
        ).agg(
            array_to_vector(array(*map(avg, scaled_features))).alias("features"),
            count("*").alias("offers"),
        )
        kmeans = KMeans(
            k=num_clusters, weightCol="offers", maxIter=100, tol=0.005, seed=1
        )
        centres = kmeans.fit(
            checkpoint(cells.select("features", "offers"))
        ).clusterCenters()
        return cls(
            scaler.means,
            scaler.deviations,
            sorted(centre.tolist() for centre in centres),
        )

    @classmethod
    def load(cls, folder: Folder) -> "Submarkets":
        return cls(**json.loads(folder.read_text(_MODEL_FILENAME)))

    def save(self, folder: Folder) -> None:
        folder.write_text(_MODEL_FILENAME, json.dumps(asdict(self)))

    def point(self) -> list[Column]:
        """Return an offer's standardised features. A feature with zero variance maps to 0."""
        feature_stats = zip(_clustering_features(), self.means, self.deviations)
        return [
            (feature - mean) / stddev if stddev else feature * 0
            for feature, mean, stddev in feature_stats
        ]

    def assign(self, offers: DataFrame) -> DataFrame:
        """Add the index of the nearest cluster centre as ``submarket``, and the ``squared_distance`` to it."""
        x, y = col("point")[0], col("point")[1]
        distances = array(
            *[(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in self.centres]
        )
        with_distances = offers.withColumn("point", array(*self.point())).withColumn(
            "distances", distances
        )
        min_distance = array_min("distances")
        cluster_id = (array_position("distances", min_distance) - 1).cast("int")
        return with_distances.select(
            *offers.columns,
            cluster_id.alias("submarket"),
            min_distance.alias("squared_distance")
        )


def find_submarkets(raw: DataFrame, folder: Folder) -> ScoringResult:
    """Fit and save the model, assign each offer to a submarket, and report the fraction of unexplained variance."""
    offers = checkpoint(get_distinct_offers(raw).select(*OFFER_COLUMNS))
    Submarkets.fit(offers).save(folder)
    model = Submarkets.load(folder)
    assignments = model.assign(offers)
    total_variance = sum(stddev > 0 for stddev in model.deviations)
    unexplained_ratio = assignments.agg(
        try_divide(avg("squared_distance"), lit(total_variance))
    ).first()[0]
    return report_metrics(
        assignments.drop("squared_distance"), folder, spread_left=unexplained_ratio
    )


def _clustering_features() -> list[Column]:
    # Clamp the unit price because dividing two finite numbers can still overflow or underflow.
    return [ln("size"), ln(clamp(unit_price(), 1e-300, 1e300))]

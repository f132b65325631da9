"""Predicts an ad's category from its title and description using a bag-of-words naive Bayes classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat_ws, lit, struct

from wardbook.functions.text import words
from wardbook.plans.models.training import (
    ScoringResult,
    in_holdout,
    report_metrics,
    save_and_reload_model,
)
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

NUM_HASH_FEATURES = 2**15


def featurise_first_versions(raw: DataFrame) -> DataFrame:
    """Return the earliest version of each ad with hashed binary bag-of-words ``features`` of its normalised text."""
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("subject", "body")]
    version = struct("list_time", "category", *text_cols)
    first_versions = (
        raw.dropna(subset="ad_id").groupBy("ad_id").agg(F.min(version).alias("first"))
    )
    tokenised = first_versions.select("ad_id", "first.*").withColumn(
        "words", words(concat_ws(" ", "subject", "body"))
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokenised).select(
        "ad_id", "list_time", "category", "features"
    )


def fit_category_model(train_df: DataFrame) -> PipelineModel:
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model, classifier = (
        Pipeline(stages=[indexer, NaiveBayes(smoothing=0.1)]).fit(train_df).stages
    )
    return PipelineModel(
        [
            classifier,
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=indexer_model.labels,
            ),
        ]
    )


def predict_categories(model: PipelineModel, ads: DataFrame) -> DataFrame:
    predicted = col("predicted").cast("long")
    return model.transform(ads).select(
        "ad_id",
        "category",
        predicted.alias("predicted_category"),
        (predicted != col("category")).alias("is_suspect"),
    )


def check_categories(raw: DataFrame, folder: Folder) -> ScoringResult:
    """Train on earlier ads and flag those in the holdout period whose predicted and listed categories differ."""
    ads = checkpoint(featurise_first_versions(raw))
    is_holdout = in_holdout("list_time", raw)
    if ads.filter(~is_holdout).isEmpty():
        output_cols = {"predicted_category": col("category"), "is_suspect": lit(False)}
        return report_metrics(
            ads.select("ad_id", "category").withColumns(output_cols).limit(0),
            folder,
            suspect_share=None,
        )
    predictions = predict_categories(
        save_and_reload_model(fit_category_model(ads.filter(~is_holdout)), folder),
        ads.filter(is_holdout),
    )
    return report_metrics(
        predictions,
        folder,
        suspect_share=predictions.agg(avg(col("is_suspect").cast("int"))).first()[0],
    )

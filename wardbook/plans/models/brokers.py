"""Scores sellers for broker-like behaviour using logistic regression trained on self-declared broker status."""

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.functions.numbers import positive_or_null
from wardbook.operators.ordering import SlicedGroups
from wardbook.plans.models.training import (
    ScoringResult,
    report_metrics,
    save_and_reload_model,
)
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

NUM_FOLDS = 3


def build_seller_profiles(raw: DataFrame) -> DataFrame:
    """Return one row per account with ``ads``, ``declared_broker``, behavioural ``features`` and ``fold``.

    The cross-validation fold is a hash of the behavioural aggregates, so neither IDs nor labels affect it.
    """
    aggregations = {
        "postings": count("*"),
        "promoted": count_if("special_display"),
        "filmed": count_if("has_video"),
        "as_owner": count_if(col("owner") == "true"),
        "phone_hidden": count_if(col("phone_hidden") == "true"),
        # The log dampens extreme counts, and quantising to integers makes the sum independent of row order.
        "images": F.sum(
            floor(16 * log1p(zeroifnull(positive_or_null("number_of_images"))))
        ),
    }
    declared_broker = when(
        col("company_ad").isin("true", "false"), col("company_ad") == "true"
    )
    ads = (
        raw.dropna(subset="account_id")
        .groupBy("account_id", "ad_id")
        .agg(
            F.max(declared_broker).alias("declared_broker"),
            F.min("area_v2").alias("area_v2"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
    )
    accounts = ads.groupBy("account_id").agg(
        count("ad_id").alias("ads"),
        F.max("declared_broker").alias("declared_broker"),
        count_distinct("area_v2").alias("districts"),
        *[F.sum(name).alias(name) for name in aggregations],
    )
    volume_features = {
        f"log_{name}": log1p(name) for name in ("ads", "postings", "districts")
    }
    rate_features = {
        f"mean_{name}": col(name) / col("postings")
        for name in aggregations
        if name != "postings"
    }
    assembler = VectorAssembler(
        inputCols=[*volume_features, *rate_features], outputCol="features"
    )
    fold = pmod(xxhash64("ads", "districts", *aggregations), lit(NUM_FOLDS))
    profiles = assembler.transform(
        accounts.withColumns(volume_features | rate_features)
    )
    return profiles.select(
        "account_id", "ads", "declared_broker", "features", fold.alias("fold")
    )


def score_sellers(raw: DataFrame, folder: Folder) -> ScoringResult:
    """Compute out-of-fold broker scores, so that no account is scored by a model trained on its own label.

    Each fold's model is saved in a separate subfolder: ``fold_0``, ``fold_1`` and so on.
    """
    accounts = checkpoint(build_seller_profiles(raw))
    labelled = accounts.dropna(subset="declared_broker").withColumn(
        "label", col("declared_broker").cast("double")
    )
    fold = col("fold")
    scored_folds = [
        _fit_and_score(
            labelled.filter(fold != fold_id),
            accounts.filter(fold == fold_id),
            folder / f"fold_{fold_id}",
        )
        for fold_id in range(NUM_FOLDS)
    ]
    scores = checkpoint(reduce(DataFrame.unionByName, scored_folds))
    return report_metrics(
        scores,
        folder,
        pairs_ordered_rightly=compute_roc_auc(
            scores, "broker_score", "declared_broker"
        ),
    )


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    label_counts = df.groupBy(score_col).agg(
        count_if(label_col).alias("trues"), count_if(~col(label_col)).alias("falses")
    )
    ranked = (
        SlicedGroups.of(label_counts, [], [score_col])
        .with_running_total("falses_so_far", col("falses"))
        .rows
    )
    u_statistic = F.sum(col("trues") * (col("falses_so_far") - col("falses") / 2))
    return ranked.agg(
        try_divide(u_statistic, F.sum("trues").cast("double") * F.sum("falses"))
    ).first()[0]


def _fit_and_score(
    train_df: DataFrame, accounts: DataFrame, folder: Folder
) -> DataFrame:
    broker_share = train_df.agg(avg("label")).first()[0]
    if broker_share in (None, 0, 1):
        score = lit(0.5 if broker_share is None else broker_share)
    else:
        model = Pipeline(
            stages=[LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)]
        ).fit(train_df)
        accounts = save_and_reload_model(model, folder).transform(accounts)
        score = vector_to_array(col("probability"))[1]
    return accounts.select(
        "account_id", "ads", "declared_broker", score.alias("broker_score")
    )

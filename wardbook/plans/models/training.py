"""Shared model utilities: time-based holdout split, model persistence and metrics reporting."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from wardbook.functions.columns import ColumnOrName
from wardbook.sources.folders import Folder

HOLDOUT_DAYS = 28

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """A model's predictions and evaluation metrics. A metric is None if there was no data to evaluate."""

    rows: DataFrame
    report: dict


def in_holdout(day: ColumnOrName, raw: DataFrame) -> Column:
    """Return whether ``day`` falls within the last ``HOLDOUT_DAYS`` days of the raw table."""
    last_day = raw.agg(F.max("list_time")).first()[0]
    return datediff(lit(last_day), day) < HOLDOUT_DAYS


def save_and_reload_model(model: PipelineModel, folder: Folder) -> PipelineModel:
    """Save a model to a new run ``folder`` and reload it, so that scoring also verifies the saved copy."""
    model.save((folder / "model").path)
    return load_model(folder)


def load_model(folder: Folder) -> PipelineModel:
    return PipelineModel.load((folder / "model").path)


def report_metrics(rows: DataFrame, folder: Folder, **metrics) -> ScoringResult:
    """Log a run's metrics and write them to ``report.json`` next to its model."""
    folder.write_text("report.json", json.dumps(metrics, indent=2))
    log.info("%s: %s", folder.path, metrics)
    return ScoringResult(rows, metrics)

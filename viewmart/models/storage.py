"""Save fitted models and their evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from viewmart.sources import files

logger = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a model to ``path``, overwriting any existing model. Raise if the folder contains anything else."""
    allowed_entries = (
        ("metadata", "data") if files.exists(spark, f"{path}/metadata") else ()
    )
    files.check_safe_to_overwrite(spark, path, *allowed_entries)
    model.write().overwrite().save(path)


def save_metrics(
    spark: SparkSession, path: str, cutoff: date, metrics: Mapping[str, float | None]
) -> None:
    """Log how a newly saved model did on the days after its cutoff, and keep that beside it in ``_quality.json``."""
    logger.info("quality of %s on the days after %s: %s", path, cutoff, metrics)
    files.create_text(
        spark,
        f"{path}/_quality.json",
        json.dumps({"cutoff": cutoff.isoformat(), **metrics}),
    )

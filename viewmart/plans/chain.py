"""End-to-end pipeline from daily logs through a CSV export and the warehouse to the segment mart."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewmart.plans.etl import run_wide_profile
from viewmart.plans.marts import publish_segments
from viewmart.plans.warehouse import WIDE_PROFILE_ATTRIBUTES, Export, Warehouse
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources import files
from viewmart.sources.csv_exports import CsvExport
from viewmart.window import ReportingWindow

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainResult:
    """The mart's rows and the stages (``export``, ``warehouse``, ``mart``) executed in this run."""

    mart: DataFrame
    stages_run: list[str]


def run_logs_to_mart(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    exports_root: str,
    warehouse_path: str,
    mart_path: str,
    export_id: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> ChainResult:
    """Export the window's wide profile, import it into the warehouse and publish the mart.

    Each stage checks its own output for completion, so a restart skips finished stages. To reprocess a period
    after its logs change, pass a higher ``export_id``.
    """
    window = ReportingWindow.parse(start_day, end_day)
    warehouse = Warehouse(spark, warehouse_path, rules)
    stages_run = []

    folder = Export(window.start, window.end, export_id).folder(exports_root)
    if not files.is_committed(spark, folder):
        run_wide_profile(
            spark,
            log_folder,
            start_day,
            end_day,
            export=CsvExport(folder, replace=True),
            rules=rules,
        )
        stages_run.append("export")

    if warehouse.import_csv(exports_root, WIDE_PROFILE_ATTRIBUTES):
        stages_run.append("warehouse")

    input_fingerprint = hashlib.sha256(
        repr((warehouse.loaded(), rules)).encode()
    ).hexdigest()
    if input_fingerprint not in files.list_completion_markers(spark, mart_path):
        publish_segments(warehouse, mart_path)
        files.mark(spark, mart_path, input_fingerprint)
        stages_run.append("mart")

    logger.info("stages run: %s", stages_run)
    return ChainResult(spark.read.parquet(mart_path), stages_run)

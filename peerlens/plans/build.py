"""The build job: every model in dependency order, checked as it is built.

Table models are stored (replacing earlier copies) and downstream models read
the stored copy, which cuts the lineage at each table. View models are
published by name. A model is skipped, and never stored, when any model it
reads was skipped or failed one of its checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerlens.plans.models import MODEL_INPUTS, MODEL_LAYERS, MODEL_SORT, Models
from peerlens.plans.quality import CHECKS, model_check_report
from peerlens.sources.sinks import publish_view, store_table

BUILD_REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("materialized", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def run_build(models: Models, warehouse_dir: str) -> DataFrame:
    """Build, store or publish, and check every model; report status and row count per model."""
    spark = models.inputs.spark
    root = warehouse_dir.rstrip("/")
    healthy: dict[str, bool] = {}
    report = []
    for name, (kind, layer) in MODEL_LAYERS.items():
        if not all(healthy.get(dep, False) for dep in MODEL_INPUTS[name]):
            healthy[name] = False
            report.append((name, kind, "skipped", None))
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
        if kind == "table":
            built = store_table(models.get(name), layer, name, root, MODEL_SORT.get(name, ()))
        else:
            built = publish_view(models.get(name), name)
        models.replace(name, built)
        checks = [c for c in CHECKS if c.model == name]
        failures = model_check_report(built, checks).agg(F.sum("failures")).first()[0]
        healthy[name] = not failures
        report.append((name, kind, "built", built.count()))
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)

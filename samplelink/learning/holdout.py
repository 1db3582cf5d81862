"""Deterministic train/holdout split and evaluation reports."""

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from samplelink.workspace import write_text_file

HOLDOUT_MODULUS = 5


def is_holdout(id_column: str) -> Column:
    """Return whether a row is held out from training. Holdout rows still receive predictions."""
    return (col(id_column) % HOLDOUT_MODULUS == 0).alias("is_holdout")


def write_report(spark: SparkSession, path: str, metrics: dict) -> None:
    write_text_file(spark, path, json.dumps(metrics, indent=2))

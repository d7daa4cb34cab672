"""The clustering report as one pretty-printed JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.operators.report import REPORT_SCHEMA


def report_json(report: DataFrame) -> DataFrame:
    """(json): the one-row report rendered as pretty-printed JSON.

    Keys come in the order algorithm, WSSE, clusters; each cluster holds id,
    size, error and terms.
    """
    return report.select(
        F.to_json(F.struct("algorithm", "WSSE", "clusters"), {"pretty": "true"})
        .alias("value"))


def write_report(report: DataFrame, path: str) -> None:
    """Write the report to ``path`` as one text file holding one JSON object.

    The report is a single row, so one output file holds it.
    """
    report_json(report).coalesce(1).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report` back with its schema."""
    return spark.read.schema(REPORT_SCHEMA).option("multiLine", True).json(path)

"""Letting Python workers import the library."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def find_library(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where the
    driver has it.  Other machines get it with ``--py-files`` or an install."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])

"""Named Parquet tables of a dataset folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = ("text_lines",)
IMAGE_TABLES = ("tag_files", "descriptor_lines", "exif_dumps")
SHARED_TABLES = ("documents", "embeddings", "part")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))

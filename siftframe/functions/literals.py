"""Embed fitted parameters, such as centroids and scaling factors, in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"ARRAY<STRUCT<{schema}>>"))
    )

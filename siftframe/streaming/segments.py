"""Assign segments to a stream of shoppers using a saved segmentation model."""

from pyspark.sql import DataFrame, SparkSession

from siftframe.operators.segmentation import Segmentation
from siftframe.plans.inputs import SHOPPERS
from siftframe.plans.segments import (
    N_SEGMENTS,
    SHOPPER_FEATURES,
    load_segmentation,
    with_segments,
)
from siftframe.runtime.workspace import resolve_output_path
from siftframe.sources.catalog import load_table
from siftframe.sources.versions import VersionedFolder, publish
from siftframe.streaming.replay import replay_table
from siftframe.streaming.sinks import append_to_table, await_queries


def assign_shopper_segments(shoppers: DataFrame, model_folder: str) -> DataFrame:
    """Assign a segment to each shopper using the saved model, which is loaded once and never updated."""
    model = load_segmentation(shoppers.sparkSession, model_folder)
    return with_segments(
        shoppers.select("customer_id", *SHOPPER_FEATURES), model, SHOPPER_FEATURES
    )


def stream_assign_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a segment to each incoming shopper and append the results to the ``labelled`` table.

    The model is fitted and saved on the first run only, so each label refers to the same centroid after a restart.
    """
    folder = resolve_output_path(spark, output_dir, "arriving_shoppers")
    if not VersionedFolder(spark, f"{folder}/model").exists():
        model = Segmentation.fit(
            load_table(spark, data_dir, SHOPPERS), list(SHOPPER_FEATURES), N_SEGMENTS
        )
        publish(spark, f"{folder}/model", model.to_tables(spark))

    labelled_df = assign_shopper_segments(
        replay_table(spark, data_dir, SHOPPERS, folder), f"{folder}/model"
    )
    await_queries(append_to_table(labelled_df, folder, "labelled"))
    return spark.read.schema(labelled_df.schema).parquet(f"{folder}/labelled")

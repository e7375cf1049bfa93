"""Read the physical plans of tagged queries from the Spark event log."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListener"
EXCLUDED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    f"{SQL_EVENT_PREFIX}SQLAdaptiveExecutionUpdate",
]


def plan_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        "spark.scheduler.listenerbus.eventqueue.capacity": "500000",
        "spark.sql.maxMetadataStringLength": "400",
        "spark.sql.ui.explainMode": "simple",
    }


@contextmanager
def recording(spark: SparkSession) -> Iterator[str]:
    """Add a unique job tag to queries run by this thread and by any threads or streams it starts."""
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield tag
    finally:
        spark.sparkContext.removeJobTag(tag)


def get_recorded_operators(spark: SparkSession, tag: str) -> list[str]:
    """Return a one-line description of each physical operator in the queries with the given job tag."""
    return _get_event_log_reader(spark.sparkContext).read()[tag]


class _EventLogReader:
    def __init__(self, spark_context: SparkContext):
        self._context = spark_context
        self._position = 0
        self._steps = defaultdict(list)
        (self._file,) = Path(spark_context.getConf().get("spark.eventLog.dir")).glob(
            "local-*"
        )

    def read(self) -> dict[str, list[str]]:
        self._context._jsc.sc().listenerBus().waitUntilEmpty(600_000)
        with self._file.open("rb") as log_file:
            log_file.seek(self._position)
            while (line := log_file.readline()).endswith(b"\n"):
                self._position += len(line)
                if line.startswith(
                    f'{{"Event":"{SQL_EVENT_PREFIX}SQLExecutionStart"'.encode()
                ):
                    event = json.loads(line)
                    for tag in event["jobTags"]:
                        self._steps[tag] += _iter_plan_operators(event["sparkPlanInfo"])
        return self._steps


_get_event_log_reader = cache(_EventLogReader)


def _iter_plan_operators(node: dict) -> Iterator[str]:
    yield node["simpleString"]
    for child in node["children"]:
        yield from _iter_plan_operators(child)

"""Capture the Spark event log for part of a test, to assert on shuffle metrics and job timing."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class SparkEventLog(list):
    def of_kind(self, event_type: str) -> list[dict]:
        return [
            event for event in self if event["Event"] == f"SparkListener{event_type}"
        ]

    @property
    def task_metrics(self) -> list[dict]:
        return [
            event["Task Metrics"]
            for event in self.of_kind("TaskEnd")
            if "Task Metrics" in event
        ]

    @property
    def shuffled_bytes(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.task_metrics
        )

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in self.task_metrics
        )

    @property
    def jobs(self) -> list[tuple[str | None, int, int]]:
        """Each job's scheduler pool, submission time and completion time, with times in epoch milliseconds."""
        end_times = {
            event["Job ID"]: event["Completion Time"]
            for event in self.of_kind("JobEnd")
        }
        return [
            (
                event["Properties"].get("spark.scheduler.pool"),
                event["Submission Time"],
                end_times[event["Job ID"]],
            )
            for event in self.of_kind("JobStart")
        ]


@contextmanager
def logged_events(spark: SparkSession, parent: Path) -> Iterator[SparkEventLog]:
    """Capture Spark events emitted inside the ``with`` block. The yielded log is populated only on exit."""
    log_dir = parent / f"events-{uuid.uuid4().hex}"
    context = spark._jsc.sc()
    jvm = spark._jvm
    events = SparkEventLog()
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (log_dir / "log").read_text().splitlines()))

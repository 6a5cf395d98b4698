"""Helpers for capturing query plans and task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class EventLog:
    text: str

    def events(self, event_type: str) -> list[dict]:
        lines = filter(None, self.text.split("\n"))
        return [
            event
            for event in map(json.loads, lines)
            if event["Event"].endswith(event_type)
        ]

    def plans(self) -> list[str]:
        """Return the physical plan of every executed query, including those that materialize intermediate results."""
        return [
            event["physicalPlanDescription"]
            for event in self.events("SQLExecutionStart")
        ]

    def rows_read(self) -> int:
        return self._total("Input Metrics", "Records Read")

    def rows_shuffled(self) -> int:
        return self._total("Shuffle Write Metrics", "Shuffle Records Written")

    def rows_written(self) -> int:
        return self._total("Output Metrics", "Records Written")

    def _total(self, group: str, metric: str) -> int:
        return sum(
            task["Task Metrics"][group][metric]
            for task in self.events("TaskEnd")
            if "Task Metrics" in task
        )


def capture_event_log(
    spark: SparkSession, output_dir: Path, action: Callable[[], object]
) -> EventLog:
    """Run ``action`` with event logging enabled and return the captured log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = output_dir / "events"
    log_dir.mkdir(parents=True)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    return EventLog((log_dir / "work").read_text())

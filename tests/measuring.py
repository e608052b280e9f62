"""Collect Spark read, shuffle and write metrics for a block of code from the event log."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def measured_work(spark, log_dir: Path):
    """Yield a Counter populated on exit with the total rows ``read``, ``shuffled`` and ``written``.

    Also records ``shuffled_bytes`` and the maximum rows per task for shuffle reads (``gathered``)
    and output writes (``stored``).
    """
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    metrics = Counter()
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["gathered"] = max(
                metrics["gathered"],
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
            metrics["stored"] = max(
                metrics["stored"], task_metrics["Output Metrics"]["Records Written"]
            )

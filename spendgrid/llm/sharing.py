"""Objects of this subpackage's classes for every task."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value`` with the code of its class where workers lack it; call the result once in each task."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)

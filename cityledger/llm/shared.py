"""Broadcast an object of bounded size to each executor once, rather than sending it with every task."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class SharedBroadcast(Generic[Value]):
    """A broadcast variable serialized with its class definition, so executors do not need this package installed.

    Each Python worker deserializes the value once and caches it for later tasks.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast on the driver and the executors. Tasks must not use it afterwards."""
        self._broadcast.destroy()

"""Broadcast instances of classes defined in this subpackage."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CodeShippingWrapper:
    """Serializes the wrapped value with cloudpickle and unpickles as that value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions; a plain broadcast would need them installed on the executors."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))

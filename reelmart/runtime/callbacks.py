"""Cleanup of the Py4J callback connections opened by ``foreachBatch``."""

from collections.abc import Callable

from py4j.clientserver import ClientServer
from pyspark.sql import SparkSession


def make_callback_closer(spark: SparkSession) -> Callable[[], None]:
    """Return a function that closes the current query's callback connection.

    Create it inside a micro-batch and call it after the query terminates. PySpark opens a socket
    and a thread for each streaming query's callbacks and never closes them, so a long-running
    process that keeps starting queries would run out of file descriptors.
    """
    gateway = spark.sparkContext._gateway
    if not isinstance(gateway, ClientServer):
        return lambda: None
    return (
        gateway.java_gateway_server.getCallbackClient()
        .getPerThreadConnection()
        .shutdown
    )

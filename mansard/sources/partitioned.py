"""Write tables with few partitions without sorting them first."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_OPEN_FILES = 16

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_lock = Lock()
_active_write_sessions: list[SparkSession] = []


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers for partitioned writes, unless the session already configures them.

    By default a task sorts its rows by output partition, buffering or spilling its entire input. In this context it
    falls back to sorting only once it reaches ``MAX_OPEN_FILES`` partitions. Contexts may overlap across threads; the
    last one to exit unsets the config.
    """
    with _lock:
        manages_conf = (
            spark in _active_write_sessions
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        )
        if manages_conf:
            spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_FILES)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        if manages_conf:
            with _lock:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.unset(_MAX_WRITERS_CONF)

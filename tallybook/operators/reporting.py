"""Counts that are logged as a by-product of whatever reads a result."""

import logging
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation


def log_observed_metrics(
    rows: DataFrame, log: logging.Logger, message: str, /, **aggregates: Column
) -> DataFrame:
    """The same lazy rows. When the first action on them ends, ``message`` is logged with the named aggregates."""
    if not log.isEnabledFor(logging.INFO):
        return rows
    observation = Observation()
    observed = rows.observe(
        observation, *(value.alias(name) for name, value in aggregates.items())
    )

    def wait_and_log() -> None:
        # The session may end without anything having read the rows.
        with suppress(Py4JError):
            if counts := observation.get:
                log.info(message, counts)

    Thread(target=wait_and_log, daemon=True).start()
    return observed

"""Daily market data, news sentiment and next-day direction models on Apache Spark."""

import sys

from pyspark import cloudpickle

from tickerframe.session import build_session
from tickerframe.settings import Settings

__all__ = ["Settings", "build_session"]
__version__ = "0.2.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

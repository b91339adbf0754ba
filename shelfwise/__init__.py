"""Spark-native retail demand and stock analytics.

The package turns daily store and product records into clean panels, stock
positions, KPI tables, per-series demand forecasts and reorder-policy
backtests.  Every operator is a function from DataFrame to DataFrame; the
``plans`` package wires operators to tables and sinks.
"""

import sys

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value in Python UDFs.

    Grouped pandas functions then carry the code they call, so executors
    need not have the package installed or on their path.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_with_closures()

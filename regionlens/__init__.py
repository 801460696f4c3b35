"""Regional coverage analytics on Spark.

Measures how well charging sites cover statistical regions and the people
who live in them: landed registry lines are cleaned and flagged (never
dropped), assigned to regions with a distributed point-in-polygon join and a
distance-bounded nearest-region fallback, joined to population carried across
boundary editions, and summarised into reconciled tables, filter-aware
measures and auditable findings.

Modules:
  sources    reading the landed tables, files, archives, workbooks and sidecars
  functions  column expressions shared by operators (text, numbers, geometry)
  operators  DataFrame -> DataFrame transformations
  plans      jobs of (spark, data_dir) that load tables and run operators
  streaming  Structured Streaming ingestion of landing batches
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on
    executors run pandas UDFs without the package installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

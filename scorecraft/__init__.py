"""scorecraft: build a supervised 0-10 score from coded party manifestos and validate it, on Spark.

The library reads coded election programmes (category shares per party and election), expert
ratings, party surveys, an external party index and a category codebook. It assembles a labelled
cohort, splits and standardises it reproducibly, fits and compares regression models, turns the
boosted-tree predictions into a 0-10 score per party, explains the score by feature influence and
checks it against independent ratings with grouped correlation tests and trend lines.

Every step is a DataFrame transformation or a Spark ML estimator and returns a DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run its UDFs and per-partition
    functions without the package being installed on the executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

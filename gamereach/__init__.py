"""Audience targeting for games on Spark.

From per-player, per-game spend and login totals, ``gamereach`` derives
implicit-feedback ratings, fits matrix-factorization models with
``pyspark.ml``, evaluates them on repeatable holdouts, searches
hyperparameters and ranks the players most likely to take up a game.
Every job is a DataFrame plan; only model fits and sinks are eager.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's UDF code to Python workers inside each task.

    Workers then need no installed copy of the package, so the library runs
    the same way from a source checkout, a notebook or ``spark-submit``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()

"""Film recommendations on Spark: content-based, plot-based, collaborative and vote-based."""

import sys

from pyspark import cloudpickle

from matinee.data import FilmData
from matinee.operators.plot import PlotScoring
from matinee.recommend import Recommender, Settings
from matinee.session import build_session
from matinee.sources.store import TableStore

__all__ = [
    "FilmData",
    "PlotScoring",
    "Recommender",
    "Settings",
    "TableStore",
    "build_session",
]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

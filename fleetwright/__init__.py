"""Spark jobs that copy, clean, audit and monitor a whole fleet of WordPress sites at once."""

import sys

from pyspark import cloudpickle

from fleetwright.settings import Settings
from fleetwright.sources.workspace import Fleet, Workspace

# Pickle the few Python helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Fleet", "Settings", "Workspace"]

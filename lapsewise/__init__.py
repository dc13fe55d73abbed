"""Churn analytics for health insurers on PySpark, from file ingestion to classifier evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# File decoding and neural network training run on executors. Pickling the package by value ships that
# code with each task, so it only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

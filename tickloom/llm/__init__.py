"""Text preprocessing for LLM training: filtering, deduplication, decontamination, source mixing and token output.

The operators expect documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in tickloom
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors need NumPy, PyArrow and pandas
# installed, but not tickloom.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

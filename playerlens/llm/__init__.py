"""Operators that prepare text corpora for training language models.

Every operator is a function on DataFrames; :mod:`playerlens.llm.queries` and
``corpus_pipeline.py`` apply them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no
# installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

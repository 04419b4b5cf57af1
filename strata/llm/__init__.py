"""Operators that prepare text and embeddings for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; the
functions in ``strata.llm.queries`` apply them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need numpy,
# pyarrow and the libraries a module names, but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

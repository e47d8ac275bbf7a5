"""Preparing documents and conversations for training language models.

Nothing else in the library imports this subpackage. ``queries`` holds the jobs over a
folder of tables; every other module is one operator with its own general interface.

Functions that run inside Python tasks travel with the task itself, so executors need the
third-party packages they use but no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

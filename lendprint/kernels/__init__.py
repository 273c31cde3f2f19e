"""Small NumPy routines that run inside tasks, each on one group whose size the calling operator has bounded."""

import sys

from pyspark import cloudpickle

# The routines travel with the tasks that call them, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

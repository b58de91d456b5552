"""Plant reports, forward curves and financial model inputs for energy markets, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

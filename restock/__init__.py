"""restock: demand analytics and stock replenishment on Spark.

From a product catalogue and a sales log (or a raw grocery stock feed) the
package cleans the inputs, builds daily and monthly demand, ranks products into
ABC classes, flags fast and slow movers, scores weekly seasonality, forecasts
demand per product in parallel and recommends how much to reorder and when,
allowing for lead times, expiry dates and likely waste.

Every step is a ``DataFrame -> DataFrame`` function, so steps compose with
``DataFrame.transform`` and Catalyst sees one plan end to end.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers (seasonality and additive-forecast kernels) receive this
# package's code with each task, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

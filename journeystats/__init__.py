"""journeystats: distributed e-commerce experiment and customer-journey analytics on Spark.

The library turns nested web-analytics sessions, experiment exposure logs and
back-office transaction exports into analysis-ready tables and runs the
statistics on them as Spark jobs:

* ``sources``   - fixed-schema readers and writers (sharded sessions, CSV, quarantine).
* ``functions`` - column-level helpers: date validation, recodes, distribution tails.
* ``operators`` - DataFrame-to-DataFrame analyses: clickstream tables, survival,
  significance tests, regression, factor analysis and clustering.
* ``plans``     - the named jobs that wire tables to operators.
* ``streaming`` - incremental versions of the jobs that must stay current.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so these need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""escrutinio: election-results and shop-event analytics as Spark DataFrame jobs.

The package turns landed API responses, worker vote files, worker file trees and
a message log into flat election tables, cleaned vote sets, vote tallies and
running event counts.  Every job is a function from DataFrames (or table paths)
to a DataFrame, so Catalyst plans the whole job and Spark runs it in parallel.

Subpackages:
    functions  column expressions (text, JSON, HTML, calendar) and scans
    sources    readers for response tables, file trees, vote files and logs
    operators  the table-level transformations
    plans      multi-step jobs that read, transform and write
    streaming  Structured Streaming jobs over the shop-event topic
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs on executors (pandas UDFs, grouped-map functions) is
# shipped with each job by value, so executors need not have the package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""tarmac: flight-delay and weather analytics on Spark.

The package cleans raw on-time flight records and daily airport weather,
joins them by airport and day, reports how often departures run late,
trains and compares delay classifiers, and scores upcoming flights from
stored forecasts.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the work and
it runs unchanged from a laptop to a large cluster.

Sub-packages:

* ``sources``   -- declared schemas and readers for tables and raw files
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- cleaning, joining, reports, profiling, models, forecasts
* ``plans``     -- end-to-end jobs and the named queries built from them
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

STUDY_AIRPORTS = ("JFK", "SFO", "LAX", "ORD", "DFW")
WIDE_AIRPORTS = ("JFK", "EWR", "LAX", "ORD", "DFW", "MCO")
TRAIN_YEAR = 2017
TEST_YEAR = 2018

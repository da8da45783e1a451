"""panelcast: market time-series forecasting jobs as Spark DataFrame operators.

Every job works on a panel of many symbols at once: the ``symbol`` column
partitions every window, join, split, scaler and model.  Sub-packages:

* ``sources``   - table readers with explicit schemas, CSV export, sinks, vendor fan-out
* ``functions`` - column expressions (dates, JSON, text) shared by the operators
* ``operators`` - DataFrame -> DataFrame building blocks (prices, indicators, ...)
* ``plans``     - end-to-end jobs that read a table folder and return results
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

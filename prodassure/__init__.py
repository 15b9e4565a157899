"""Production assurance on Spark.

Cleans monthly hydrocarbon production returns, converts them to barrels of
oil equivalent, fits a decline curve to every reporting unit in parallel,
reconciles actual with expected output, prices the gap, grades the months
worth auditing and summarises each unit. Every step is a DataFrame in,
DataFrame out function, keyed by reporting unit, so the whole portfolio is
processed in one distributed plan.

Package layout:

* ``sources``    table readers, CSV return-file parsing, run folders
* ``functions``  column expressions: unit keys, month parsing, rounding, text
* ``operators``  table-level operators (cleaning, time axis, fits, audit, ...)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs that keep results current
"""

from prodassure.params import AssuranceParams

__all__ = ["AssuranceParams"]

"""Spark-native analytics for land-registry property transactions.

The package cleans a raw deed export into a prepared transaction table,
profiles prices by year, district, mall and landmark, and fits and compares
yearly price forecasting models -- for the whole market or for every segment
at once -- as DataFrame-to-DataFrame operators on Spark SQL and MLlib.

Layout:

* ``sources``   -- typed readers and writers for the export and result tables
* ``functions`` -- column expressions (date parsing, numeric coercion, rounding)
* ``operators`` -- table operators (cleaning, sequence windows, aggregates,
  quantiles, amendments, modelling)
* ``plans``     -- end-to-end jobs composed from the operators
* ``streaming`` -- Structured Streaming loaders and incremental aggregates
"""

__version__ = "0.1.0"

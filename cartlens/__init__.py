"""Customer revenue and retention analytics for online-shop order data, on Spark.

Sub-packages:

* ``functions``  column expressions (exact ratios, calendar months, parsing, draws)
* ``sources``    table schemas and readers
* ``operators``  the analyses, as functions from DataFrames to DataFrames
* ``plans``      table-level jobs: analyses over a dataset root, loading,
                 validation, generation and the analysis suite
* ``streaming``  the order feed read as a stream
"""

__version__ = "0.1.0"

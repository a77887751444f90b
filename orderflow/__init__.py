"""orderflow: commerce order feeds turned into an order-line fact table on Spark.

The package is organised as plain DataFrame-to-DataFrame functions:

* ``functions``  -- column expressions (keys, parsing, hashing, business day, ...)
* ``operators``  -- generic relational building blocks (latest row per key,
  top rows with ties, ordered string aggregation, renaming, unions)
* ``sources``    -- reading landed tables, the paged order listing and the
  landed lookup responses
* ``sinks``      -- writing the order-line store, quarantine tables and the run log
* ``plans``      -- the order, catalog, fact, load and report transformations
* ``streaming``  -- Structured Streaming jobs over arriving listings and payments
* ``jobs``       -- runnable entry points taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"

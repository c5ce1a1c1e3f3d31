"""tidewater: lakehouse and event-stream jobs written as PySpark DataFrame transformations.

Subpackages:

* ``sources``   -- table schemas, landing readers, table sinks and catalog loads.
* ``functions`` -- column-level rules: plan prices and tiers, date/time text, the event codec.
* ``operators`` -- DataFrame -> DataFrame building blocks and reports.
* ``plans``     -- end-to-end batch pipelines (medallion refresh, catalog loads, review table).
* ``streaming`` -- Structured Streaming jobs over topic copies and landing folders.
* ``jobs``      -- one function per report, taking ``(spark, tables_dir)``;
  ``python -m tidewater`` lists and runs them.
"""

__version__ = "0.1.0"

"""spendlens: Spark-native analytics for customer and card-transaction data.

The package validates and loads the customer and transaction exports, joins
and enriches them, reports spend by category, city, customer and monthly
demographic segment, publishes and decodes JSON messages on topics, monitors
topic contents and generates reproducible synthetic tables.  Every job is a
composition of built-in DataFrame operators, so the same code runs on a laptop
and on a large cluster, in batch and in Structured Streaming.

Layout:

* ``functions`` - column expressions (parsing of raw text, JSON codecs).
* ``sources``   - tables, CSV exports, topic logs and result storage.
* ``operators`` - DataFrame -> DataFrame building blocks and reports.
* ``streaming`` - Structured Streaming jobs over the topic log.
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.7.0"

"""tillroll: Spark-native customer, order and sales analytics.

Sub-packages:

* ``functions``: Column helpers for dirty text, dates and exact ratios.
* ``operators``: relational and array building blocks (as-of rows, top-k,
  bag difference, null-aware anti join, sequence-table operations).
* ``sources``: declared table schemas, readers and atomic table sinks.
* ``plans``: the loyalty, delivery, weekly sales and array analyses.
* ``streaming``: Structured Streaming versions of the running reports.
"""

__version__ = "0.1.0"

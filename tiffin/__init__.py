"""Tiffin: an incremental food-delivery warehouse on Apache Spark.

Landed loyalty, order and courier data is staged, modelled as a snowflake schema and
summarised in two financial marts: daily restaurant settlements and monthly courier payouts.
"""

__version__ = "0.1.0"

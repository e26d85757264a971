"""Chatbot log lakehouse on Spark.

Loads message and intent-prediction exports incrementally into a silver table,
maintains daily gold summaries with exact, mergeable user sets, and answers the
dashboard and data-quality queries over them.
"""

__version__ = "0.1.0"

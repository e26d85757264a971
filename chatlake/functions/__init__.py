"""Column expressions: time text, labels, value tests and text normalisation."""

from chatlake.functions.labels import (FALLBACK, NOT_UNDERSTOOD, final_intent, is_blank,
                                       is_filled, nan_to_null)
from chatlake.functions.times import (SILVER_TIME_FORMAT, parse_export_time, silver_log_date,
                                      silver_timestamp, to_silver_text)

__all__ = ["FALLBACK", "NOT_UNDERSTOOD", "SILVER_TIME_FORMAT", "final_intent", "is_blank",
           "is_filled", "nan_to_null", "parse_export_time", "silver_log_date",
           "silver_timestamp", "to_silver_text"]

"""tidewater: coastal water-quality curation on Spark.

Reads the raw exports of several monitoring programmes, screens readings by
their quality codes and units, reshapes them into one observation table with
station metadata, and derives station summaries, coverage lists, time series
and map-ready tables. Every step is a lazy DataFrame transformation, so the
whole curation plans as one Spark job per output.
"""

__all__ = ["schemas", "session"]

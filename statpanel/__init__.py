"""statpanel: indicator panels on Spark.

Decode landed statistics-API responses and web pages, align sparse series
into panels of one row per area and year, profile and validate them, and
export them, all as DataFrame transformations.
"""

__version__ = "0.1.0"

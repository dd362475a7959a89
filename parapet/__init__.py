"""Building-footprint analytics on plain PySpark."""

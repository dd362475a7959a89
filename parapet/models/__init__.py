"""Spark ML models that impute missing footprint attributes and classify neighbourhoods."""

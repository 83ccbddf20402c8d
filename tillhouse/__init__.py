"""A layered retail lakehouse on PySpark: landing, bronze, silver, gold and demand forecasts."""

__version__ = "0.2.0"

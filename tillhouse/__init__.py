"""An e-commerce data warehouse on PySpark: ETL, data quality, reporting and machine learning."""

__version__ = "0.1.0"

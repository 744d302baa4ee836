"""Machine learning models. Each trains only on historical data and can be evaluated on later data."""

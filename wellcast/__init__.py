"""Analytics and next-month oil forecasts over monthly well filings, on Apache Spark."""

__version__ = "0.1.0"

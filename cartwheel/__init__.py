"""Order analytics for a fast grocery delivery service: ingestion, validation, reports and demand forecasts."""

__version__ = "0.1.0"

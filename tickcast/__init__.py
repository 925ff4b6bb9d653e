"""tickcast: daily-bar quality, indicators and per-ticker forecasting as Spark jobs."""

__version__ = "0.1.0"

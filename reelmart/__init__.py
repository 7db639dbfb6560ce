"""An incrementally maintained box-office warehouse on Spark."""

__version__ = "0.1.0"

"""Sales, purchasing and inventory analytics for a shoe retail chain, on Apache Spark."""

__version__ = "0.2.0"

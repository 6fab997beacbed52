"""Treasury cash-flow and liquidity analytics on Apache Spark."""

__version__ = "0.1.0"

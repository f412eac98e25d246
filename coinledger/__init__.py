"""coinledger: a daily crypto-market fact table built from landed API responses, on Spark."""

__version__ = "0.1.0"

"""PySpark analytics for a multi-chain lending protocol."""

__version__ = "0.1.0"

"""Build and maintain a star schema of song plays with PySpark."""

__version__ = "0.1.0"

"""Purchase-intent scoring and offline-conversion feeds for e-commerce, built on Apache Spark."""

__version__ = "0.1.0"

"""Feature engineering, out-of-fold scoring and blending for card payment risk on Apache Spark."""

__version__ = "0.1.0"

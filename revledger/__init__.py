"""An auditable revenue history from change-data-capture logs, on Apache Spark."""

__version__ = "0.1.0"

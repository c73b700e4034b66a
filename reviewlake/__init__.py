"""Customer-review ingestion, modelling and quality checks on Apache Spark."""

__version__ = "0.1.0"

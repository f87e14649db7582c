"""Profile, model and score card transactions for fraud on Apache Spark."""

__version__ = "0.1.0"

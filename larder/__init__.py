"""Profile, clean, vectorize and classify recipes by their ingredients, on Apache Spark."""

__version__ = "0.1.0"

"""A bike-share availability warehouse on Spark: from raw feed responses to a star schema and its reports."""

__version__ = "0.1.0"

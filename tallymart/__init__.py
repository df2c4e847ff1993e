"""Financial reporting on a retail star schema, built on Spark."""

__version__ = "0.1.0"

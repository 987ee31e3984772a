"""Batch and streaming jobs on Apache Spark for orders, purchases, messages, texts and storage."""

__version__ = "0.1.0"

"""Batch and streaming payment fraud screening on Apache Spark."""

from paysieve.session import build_session
from paysieve.settings import Settings

__all__ = ["Settings", "build_session"]

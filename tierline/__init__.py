"""Medallion architecture (bronze, silver, gold) data pipelines for Apache Spark.

The package provides column expressions (``functions``), DataFrame transformations
(``operators``), readers and table storage (``sources``), batch jobs for each business domain
(``plans``) and their Structured Streaming counterparts (``streaming``).
"""

from tierline.session import build_session
from tierline.sources.lake import Lake

__all__ = ["Lake", "build_session"]

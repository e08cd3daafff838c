"""Inventory analytics for multi-branch traders, on Apache Spark."""

from stocklens.config import Conventions, Corrections
from stocklens.session import build_session
from stocklens.sources.extract import Extract
from stocklens.sources.schemas import SchemaMismatch

__all__ = ["Conventions", "Corrections", "Extract", "SchemaMismatch", "build_session"]

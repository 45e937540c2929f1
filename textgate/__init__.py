"""Audit, split, model and monitor a labelled text corpus on Spark."""

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.errors import BundleError, GateFailed, InputError, TextgateError

__all__ = [
    "COMPLAINTS",
    "BundleError",
    "CorpusSpec",
    "GateFailed",
    "InputError",
    "TextgateError",
]
__version__ = "0.1.0"

"""Tallyhouse builds an auditable data warehouse from messy multi-system retail extracts."""

__version__ = "0.1.0"

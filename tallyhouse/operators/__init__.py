"""Reusable, domain-agnostic ``DataFrame -> DataFrame`` operators parameterised by column name."""

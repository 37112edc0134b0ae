"""Relational operators Spark lacks as one call: skew-safe joins, sessions, components, sampling."""

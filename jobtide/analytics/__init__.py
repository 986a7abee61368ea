"""Indicators and reports built on the cleaned and loaded offers."""

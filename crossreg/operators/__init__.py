"""Reusable DataFrame operators: key masks, holders, screening, coverage, profiles."""

"""Whole jobs composed from the operators, plus join and output helpers."""

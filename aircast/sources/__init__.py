"""Readers for landed raw inputs and writers for result tables."""

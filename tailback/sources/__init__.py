"""Readers and writers for the input and output formats of bottleneck data."""

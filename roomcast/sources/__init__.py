"""Readers and cleaners for landed raw inputs, plus table sinks."""

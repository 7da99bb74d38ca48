"""Compositions of operators into study plans and runnable jobs."""

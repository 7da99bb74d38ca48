"""DataFrame -> DataFrame operators over long tables keyed by market.

Every operator takes ``keys``: the group columns that make studies
independent (``("market",)`` by default; a stress run adds ``"start"``).
Raw rows are reduced to period grain first, so window partitions are bounded
by calendar length and parallelism comes from the keys.
"""

"""Structured Streaming jobs that keep tables current as landed data arrives.

Each job writes every micro-batch attempt to a fresh epoch folder and never
replaces stored files.  Readers merge the folders by key (merge on read) with
rules that repeated rows cannot change, so a batch replayed after a failure
changes nothing; ``compact`` folds them into a single new table.
"""

"""Operators of a training-data pipeline: tokens, duplicates, quality, mixing, sharding."""

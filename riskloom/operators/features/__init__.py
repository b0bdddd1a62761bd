"""Build point-in-time feature tables from event tables.

A ``FeatureSpec`` defines the features, and a ``Population`` defines the entities and their as-of
dates. ``builder`` computes the features directly, ``staging`` computes them through stored
intermediate blocks, and ``incremental`` keeps a stored feature table up to date.
"""

"""Nearest-neighbour search and classification without an all-pairs comparison.

``cells`` partitions the vector space, ``search`` routes each query only to the cells that may
contain its neighbours, ``compare`` computes distances within those cells, and ``classify`` predicts
labels by majority vote.
"""

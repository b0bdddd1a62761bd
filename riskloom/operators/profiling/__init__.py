"""Operators that compute the data for exploratory charts.

Each operator reduces a table of any size to the data needed to plot a chart. Null, NaN and infinite
values are excluded, duplicate rows are all counted, and a null category forms its own group.
"""

"""Temporal joins and windows for tables with any schema.

Time columns may be timestamps, dates or integers. The operators tolerate heavy key skew: none of
them builds a per-key cross product or sorts all rows of a key in a single task.
"""

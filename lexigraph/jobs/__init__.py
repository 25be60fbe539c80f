"""Batch jobs that read from and write to storage.

Each job validates its paths up front, never overwrites existing data, and raises if a stage fails.
"""

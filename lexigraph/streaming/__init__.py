"""Structured Streaming jobs that incrementally maintain a stored table.

Each job takes streaming DataFrames from any source and a dedicated folder. No job sets a Spark
watermark, since watermarks drop late rows. A late row corrects the results, or is stored separately
if the results are final. Large or unbounded state is kept in RocksDB or in stored tables.
"""

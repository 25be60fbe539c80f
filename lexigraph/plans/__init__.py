"""Query plan utilities that keep operators balanced and fault tolerant at scale: checkpoints,
salted joins, distributed row numbering and partitioning for iterative jobs."""

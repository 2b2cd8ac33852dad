"""Batch jobs. Each processes any number of files or runs as a single dataset rather than sequentially."""

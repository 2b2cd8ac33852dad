"""Readers and writers for file directories, tables, the warehouse, databases and the weather API."""

"""Storage I/O: input tables, export files, the store and job outputs."""

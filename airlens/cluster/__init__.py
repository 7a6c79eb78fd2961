"""Cluster utilities for scratch storage, file system access, partitioning and concurrency."""

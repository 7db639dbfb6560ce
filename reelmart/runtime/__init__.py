"""Shared Spark runtime utilities: session config, file systems, caching and scratch storage."""

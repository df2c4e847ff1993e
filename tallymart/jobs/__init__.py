"""Batch jobs that write tables: builds, loads, merges, exports and the report suite.

Each job takes a source directory and an output directory, and is safe to rerun if interrupted at any point.
"""

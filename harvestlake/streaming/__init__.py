"""Structured Streaming variants of the batch jobs.

Each stream watches a folder for new files with a declared schema, applies
the same operator functions as the batch job, and keeps its progress in a
checkpoint folder, so a stopped query resumes after the last processed file.
"""

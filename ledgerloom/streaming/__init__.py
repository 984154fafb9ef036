"""Structured Streaming jobs: extracts, statements and transactions as they arrive.

Every job keeps its progress in a checkpoint folder under the store root, so
a stopped query resumes where it left off.  Sinks are idempotent per
micro-batch id: a batch replayed after a failure rewrites exactly what it
wrote before.
"""

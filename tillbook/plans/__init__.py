"""Batch jobs: each reads its inputs, applies the operators and writes the result."""

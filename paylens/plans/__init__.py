"""End-to-end batch jobs: read inputs, run operators, write result tables."""

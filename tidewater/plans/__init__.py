"""End-to-end batch pipelines."""

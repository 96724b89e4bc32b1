"""Structured Streaming jobs: landing API pages, a running country summary, incremental star load."""

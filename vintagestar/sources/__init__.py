"""Readers and writers: stored tables, dated layers, raw snapshot files, API pages and staging."""

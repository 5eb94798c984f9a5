"""Runnable queries: each takes (spark, base_dir) plus optional parameters, reads the
input tables under base_dir and returns a lazy DataFrame."""

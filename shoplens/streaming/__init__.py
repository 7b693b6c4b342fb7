"""Incremental jobs that keep result tables current as raw rows arrive."""

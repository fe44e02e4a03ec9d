"""Structured Streaming jobs and utilities to run, restart, finalize and replay them."""

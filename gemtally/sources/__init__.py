"""Readers and decoders that convert batch or streaming input into typed rows."""

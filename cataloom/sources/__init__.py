"""Readers and writers. All use explicit schemas rather than schema inference."""

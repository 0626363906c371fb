"""Readers and writers: raw vendor downloads, staged CSV text and stored tables."""

"""Readers and writers: raw deliveries, files, and stored layer tables."""

"""Readers and writers: CSV deliveries, JSON taxonomies, file listings and stored tables."""

"""Readers and writers for image directories, archives, metadata and result tables."""

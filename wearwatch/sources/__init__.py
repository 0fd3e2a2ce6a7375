"""Readers, cleaners and table stores: the reading feed, landed text files and saved detectors."""

"""Readers and writers of the raw record tables and the stored event table."""

"""Batch jobs and the catalog of named reports over a folder of record tables."""

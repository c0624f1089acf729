"""Readers and writers: input tables and files, reports, rejected rows and stored tables."""

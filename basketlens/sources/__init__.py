"""Readers and writers: project tables, CSV, landed day directories, JDBC."""

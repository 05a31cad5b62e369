"""Readers: delimited lines, path selection, JSON documents and JDBC."""

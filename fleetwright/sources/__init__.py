"""Readers and writers for declared tables, job outputs, dumps, logs, text files and directory trees."""

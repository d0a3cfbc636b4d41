"""Readers and writers: the back-office tables, statement files and report sinks."""

"""Readers: named tables, CSV, JDBC, REST pages, the message bus and generated records."""

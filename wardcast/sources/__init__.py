"""Data I/O: table schemas, CSV exports, stored tables and scratch space."""

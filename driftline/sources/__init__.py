"""Readers for landed tables and writers for the stores the jobs maintain."""

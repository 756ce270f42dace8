"""Readers and writers: input tables, the raw and processed zones, and the warehouse."""

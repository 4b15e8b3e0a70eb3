"""Assembled floor runs over whole tables, their reports and their sinks."""

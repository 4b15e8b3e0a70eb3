"""Structured Streaming jobs: the newest object per scope, incremental floor refresh and the change log."""

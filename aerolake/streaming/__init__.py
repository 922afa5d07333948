"""Incremental jobs: restartable file streams into bronze and gold, and the index sync."""

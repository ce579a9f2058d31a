"""Continuous and incremental loading of filing lines."""

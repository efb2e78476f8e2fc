"""Readers for the trade log, feed frames, asset list and serving-table history."""

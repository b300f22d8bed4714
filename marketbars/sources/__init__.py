"""Readers for the inputs and writers for the bar store, the summary and other results."""

"""Readers and parsers for the action log, dimensions, tasks and ad clicks."""

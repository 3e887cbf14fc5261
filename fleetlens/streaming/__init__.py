"""Structured Streaming forms of the refresh-on-demand reports."""

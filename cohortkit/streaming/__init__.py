"""Structured Streaming and incremental-load jobs over the invoice line table."""

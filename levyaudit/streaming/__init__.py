"""Structured Streaming jobs that keep audit tables current as invoices and lines arrive."""

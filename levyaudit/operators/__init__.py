"""Reusable relational operators: interval joins, running totals, interval merges."""

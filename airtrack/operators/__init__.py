"""Reusable DataFrame -> DataFrame operators: data-quality checks, gap-free
numbering, period-over-period change and key-preserving joins."""

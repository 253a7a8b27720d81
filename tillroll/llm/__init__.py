"""Operators that turn a text corpus into training data: filters, duplicates, mixing and packing."""

"""Relational and sequence-table operators built from DataFrame primitives."""

"""Relational building blocks composed by the business queries."""

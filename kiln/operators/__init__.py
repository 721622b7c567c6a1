"""Reusable DataFrame operators: deduplication, row rules, versioning, graphs,
sketches and market-basket counting."""

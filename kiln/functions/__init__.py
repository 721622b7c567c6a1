"""Column-level helpers (CSV tokenising, strict type conversion, money)."""

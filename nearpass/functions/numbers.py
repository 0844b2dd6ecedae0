"""Formatting for numeric SQL literals."""


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal without loss of precision."""
    return f"({float(value)!r}D)"

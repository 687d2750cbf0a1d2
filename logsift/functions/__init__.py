"""Column expressions: line grammar, value typing, routes and agent labels."""

from logsift.functions import agent, line, values

__all__ = ["agent", "line", "values"]

"""Exceptions raised by operators in strict mode."""


class LineageError(ValueError):
    """Raised when invalid input could cause missing or incorrect dependencies."""


class CyclicGraphError(LineageError):
    """Raised when the graph contains a cycle and therefore has no topological order."""

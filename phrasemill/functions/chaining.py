"""Compose SQL expressions so that every intermediate value is computed once per row.

Most cleaning steps reference their input several times, so nesting them directly would grow expression size and
evaluation cost exponentially. A value bound to a lambda variable is computed once, wherever the optimizer moves the
expression.
"""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, using the finish function of an empty ``aggregate``."""
    return f"aggregate(array(), {value}, (kept, nothing) -> kept, {name} -> {body})"


def chain(expr: str, *steps: str) -> str:
    """Return SQL that applies ``steps`` to ``expr`` in order. Each step references the previous result as ``text``."""
    for step in steps:
        expr = let("text", expr, step)
    return expr

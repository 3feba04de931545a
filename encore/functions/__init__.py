"""Column expressions shared by the operators; all run inside the JVM."""

from encore.functions.numbers import parse_double, parse_integer
from encore.functions.scores import mean_score
from encore.functions.text import space_tokens, whitespace_tokens

__all__ = ["parse_double", "parse_integer", "mean_score", "space_tokens", "whitespace_tokens"]

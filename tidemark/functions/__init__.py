"""Column expressions shared by the operators."""

from tidemark.functions.draws import uniform_index, uniform_long

__all__ = [ "uniform_index", "uniform_long"]

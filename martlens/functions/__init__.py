"""Column expressions shared by the analyses (all built-in Spark functions, no UDFs)."""

from martlens.functions.expressions import *

"""Column expressions: every function maps ``Column``s to a ``Column``.

They are plain built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

"""Helpers for building Spark SQL expressions.

The helpers take and return SQL strings. A string expression needs one call from Python to the JVM, whereas a
tree of ``Column`` objects needs several per operator; the optimised plan is the same.
"""

"""Scalar expressions built entirely from Spark built-in functions.

The raw text parsers take and return SQL expression strings. A wide feed needs hundreds of calls, and
one parsed expression per column is much faster to plan than the equivalent tree of ``Column`` objects.
``fields`` combines the parsers into the field types used by the rest of the library.
"""

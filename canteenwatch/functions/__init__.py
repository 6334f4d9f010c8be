"""Column expressions: time conversion, rates, finding labels, CSV and JSON text.

Every function returns a native Spark ``Column``, so it runs inside
whole-stage code generation with no Python per row.
"""

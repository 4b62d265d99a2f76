"""Column-expression helpers: time windows, seeded uniforms and decisions.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation and filters on them reach the Parquet scan.
"""

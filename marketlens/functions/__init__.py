"""Column expressions: text masking and cleaning, score arithmetic, times, URLs.

All of them are native Spark expressions, so they stay in the JVM and inside
whole-stage code generation.
"""

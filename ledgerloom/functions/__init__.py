"""Column expressions: CSV field splitting, null tokens, coercions, storage casts, file names.

Every function here returns a built-in Spark column expression, so it runs inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

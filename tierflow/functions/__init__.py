"""Column expressions that use only built-in Spark functions and run in the JVM.

The helpers take and return SQL strings. Spark parses a whole expression in one call, whereas each `Column`
operation is a Py4J round trip. That overhead adds up to seconds in jobs that build a plan for every drop or batch.
"""

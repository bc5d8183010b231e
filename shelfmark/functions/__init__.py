"""Spark SQL expression builders. Each takes and returns SQL strings, so all run in the JVM."""

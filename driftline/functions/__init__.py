"""Column expressions used across the operators (all JVM-side built-ins, no Python UDFs)."""

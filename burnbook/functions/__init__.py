"""Column expressions: the scalar building blocks of every job (all JVM-side, no UDFs)."""

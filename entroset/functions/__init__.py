"""Column expressions shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

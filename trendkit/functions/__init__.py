"""Column expressions shared by the operators (all JVM built-ins except the HTML selector)."""

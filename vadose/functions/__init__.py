"""Native column expressions for row-level rules and formulas, evaluated entirely in the JVM."""

"""Pure functions that build native column expressions, which are evaluated in the JVM."""

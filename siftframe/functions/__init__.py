"""Row-level expressions, all evaluated in the JVM."""

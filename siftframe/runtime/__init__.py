"""Runtime support for operators: session setup, size limits, shared storage and concurrent actions."""

"""Table readers and writers: named datasets, CSV, relational databases and versioned outputs."""

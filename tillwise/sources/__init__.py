"""Table and CSV readers, and output writers."""

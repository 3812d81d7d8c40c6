"""Reading feeds and tables, and writing the stored tables."""

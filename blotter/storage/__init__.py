"""Storage for intermediate and final job results: files, scratch tables and versioned tables."""

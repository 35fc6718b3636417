"""I/O for input tables, CSV uploads and versioned output directories."""

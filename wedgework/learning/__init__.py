"""Models fitted to the structure of a graph."""

"""Reports and fraud signals, implemented as transformations that return results without writing output."""

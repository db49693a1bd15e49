"""k-means over sparse vectors, with multiple runs trained together, and reports on the results."""

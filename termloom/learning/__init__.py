"""Models trained on the same terms and vectors that search and clustering use."""

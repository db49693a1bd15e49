"""Storage, join and ordering strategies that tolerate data skew and executor loss."""

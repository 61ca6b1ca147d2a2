"""Column-level functions: test statistics' tails and seeded randomness."""

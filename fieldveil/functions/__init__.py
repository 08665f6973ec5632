"""Column functions: digests, keyed draws, type-directed value rewrites, JSON text rewrites."""

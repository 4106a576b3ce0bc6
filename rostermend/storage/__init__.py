"""Storage layer for jobs: scratch space, versioned folders and stored tables."""

"""MinHash near-duplicate detection: sketching, candidate verification and connected components."""

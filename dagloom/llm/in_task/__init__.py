"""Executor-side NumPy and Arrow helpers that process batches whose size is bounded by the calling operator."""

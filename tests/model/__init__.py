"""Unoptimized, pure Python reference implementations of the library, used as test oracles."""

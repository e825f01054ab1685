"""Algorithms on directed graphs represented as ``(src, dst)`` tables.

Nodes may be numbers, strings or structs. Unless documented otherwise, ``edges`` has no duplicates,
null endpoints or self-loops, as returned by ``graph_edges``, and may be deep or cyclic.

A query runs in up to three stages, each handling only what the previous stage left unresolved:

1. ``blocks`` resolves everything local to bounded blocks of neighbouring edges, which is nearly all of it.
2. ``contraction`` and ``index`` encode all remaining paths as ``routes``, regardless of depth.
3. ``frontier`` runs a breadth-first search on graphs too interconnected for routes, which are shallow.
"""

"""Operators on link graphs.

An adjacency is a DataFrame of ``(page, links)`` and a rank state is one of ``(page, rank, links)``,
each with one row per input line. A page is *declared* if it starts a line. If a page is declared
more than once, deduplication retains its lexicographically greatest link list. The pages of a graph
are all names on any line, and a *dangling node* is a page with no out-links after deduplication.
"""

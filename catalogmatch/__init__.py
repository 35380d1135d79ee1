"""Resolve free-text crop-input product names against a product catalog on Spark.

The package reads sprayer records, pulls product names out of their JSON
payload and resolves each name through an ordered, first-match-wins cascade
(junk detection, alias and catalog lookups, abbreviation expansion, N-P-K and
2,4-D patterns, prioritised regex rules and a token-set similarity join).  It
keeps an append-only decision log, a review queue, a watermark history and a
run log, and offers reports over all of them.
"""

__all__ = ["session", "queries"]

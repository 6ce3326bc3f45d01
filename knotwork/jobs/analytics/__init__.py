"""Whole-graph analytics: structure, community detection and centrality."""

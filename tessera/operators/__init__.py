"""DataFrame-to-DataFrame operators of the knowledge graph."""

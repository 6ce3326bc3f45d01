"""Jobs for storing, searching and training on node embeddings."""

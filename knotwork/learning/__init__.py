"""Models trained on the graph and its embeddings. Spark computes small aggregates, and NumPy fits the models from them."""

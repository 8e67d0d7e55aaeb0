"""Size-bounded models shared across tasks: text encoders and cluster centroids."""

"""Text features for movies: TF-IDF weights, embeddings, and text pair scores."""

"""Feature tables for movies and users, and the model inputs and training examples derived from them."""

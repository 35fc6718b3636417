"""Classifiers on hashed TF-IDF features, with hyperparameter search."""

"""End-to-end jobs that chain the operators and models and store their results."""

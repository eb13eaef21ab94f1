"""DataFrame operators: clustering, ranking, evaluation and versioning."""

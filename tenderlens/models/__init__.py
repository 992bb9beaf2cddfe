"""Models trained on vendor records: predictions, recommendations, segments and scores."""

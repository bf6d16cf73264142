"""Models trained on historical labels and supervisor reviews."""

"""Subject identity resolution based on ear tags."""

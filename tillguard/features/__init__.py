"""Transaction features: time, amount patterns, card behaviour and position in component space."""

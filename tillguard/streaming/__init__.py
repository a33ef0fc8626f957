"""Structured Streaming jobs: live scoring, card features, volumes, monitoring and feedback triggers."""

"""Models trained on pre-campaign data and applied to later periods."""

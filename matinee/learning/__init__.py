"""Models trained on ratings and plot text."""

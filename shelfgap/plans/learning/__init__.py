"""Machine learning models that offer data-driven alternatives to the hand-written rules and thresholds."""

"""Match products across the two markets by title similarity."""

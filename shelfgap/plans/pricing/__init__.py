"""Price comparisons across markets, sellers and time."""

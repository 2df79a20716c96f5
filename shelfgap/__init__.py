"""Price intelligence for electronics listings across the Saudi and US markets, on Spark."""

"""Clean raw marketplace and shopping search extracts into one catalogue per market."""

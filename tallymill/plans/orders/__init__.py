"""Process the shop's order feed: JSON orders with products encoded in a single string field."""

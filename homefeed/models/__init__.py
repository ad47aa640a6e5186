"""Models trained on listings: prices, home types, segments, volumes and a price index."""

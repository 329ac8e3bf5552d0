"""Reports on prices, hosts, markets, listings and reviews, built from the star schema."""

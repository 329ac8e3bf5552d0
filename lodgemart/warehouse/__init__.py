"""Read, load and repair the star schema."""

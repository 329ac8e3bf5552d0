"""Data quality checks for staged loads and the warehouse. Failures are reported but never block a load."""

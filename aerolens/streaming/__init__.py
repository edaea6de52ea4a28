"""streaming of aerolens."""

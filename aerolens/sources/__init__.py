"""sources of aerolens."""

"""operators of aerolens."""

"""plans of aerolens."""

"""Definitions of the landing, bronze, silver and gold layers and the transformations between them."""

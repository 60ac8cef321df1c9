"""Correlation, lead time and media noise analyses of article views against ILI."""

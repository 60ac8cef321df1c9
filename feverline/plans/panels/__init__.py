"""Weekly panels and the target series used as inputs to the analyses and models."""

"""Forum comments as a disease surveillance signal."""

"""ILI nowcasts and forecasts, with evaluation on held-out weeks."""

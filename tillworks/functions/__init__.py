"""Column expressions for row filters, labels and measures. Nothing here triggers a shuffle."""

"""Models that infer missing offer attributes."""

"""Model definitions and helpers for loading them and running inference on workers."""

"""Search, projection, clustering and prediction on extracted features."""

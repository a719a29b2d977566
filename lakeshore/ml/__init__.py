"""Trip-duration models: features, category encoding, regression, clustering, evaluation."""

"""Text classification: MLlib training, model bundles and the model registry."""

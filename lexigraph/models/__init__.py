"""Model training and inference on text corpora and link graphs with Spark."""

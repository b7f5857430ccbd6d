"""Models trained on Spark, and adapters for pretrained language models."""

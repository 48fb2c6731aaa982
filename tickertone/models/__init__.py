"""Training and inference on Spark for sentiment scorers and direction models."""

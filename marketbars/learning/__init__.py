"""Spark ML models trained on bars. Each module covers feature engineering, training and scoring."""

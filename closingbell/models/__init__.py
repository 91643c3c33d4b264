"""Models trained on the quotes, using Spark for feature engineering, fitting and scoring."""

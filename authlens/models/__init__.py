"""Models trained on login data. Feature engineering, training and scoring all run as Spark jobs."""

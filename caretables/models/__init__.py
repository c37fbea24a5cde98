"""Models trained on the gold tables. Training and scoring both run on the executors."""

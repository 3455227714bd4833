"""Models trained on viewing behaviour. Training saves a model, which a separate scoring step loads."""

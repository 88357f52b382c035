"""End-to-end jobs: train and save models, export audiences, search hyperparameters."""

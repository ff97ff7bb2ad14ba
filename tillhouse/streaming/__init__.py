"""File-based streaming jobs. Each run processes the available files, checkpoints its progress and stops."""

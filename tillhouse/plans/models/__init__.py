"""Customer, product and revenue models with distributed training and inference."""

"""Search behaviour models with distributed training and scoring."""

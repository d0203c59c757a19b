"""Models trained on the tables, and pretrained models applied to them."""

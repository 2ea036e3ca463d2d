"""Model preparation, segmentation, classification and screening."""

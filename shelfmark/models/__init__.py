"""Models trained on the catalog: prediction, segmentation and recommendation."""
